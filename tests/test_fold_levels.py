"""The chunked fold for hot keys equals the one-task fold, on made-up level moves."""

from __future__ import annotations

import datetime
import random

from depotline.operators.batch import fold_levels


def _calls(spark, n, seed):
    rnd = random.Random(seed)
    base = datetime.datetime(2026, 3, 2)
    rows = []
    for i in range(n):
        van = rnd.choice(["a", "a", "a", "b"])
        ts = base + datetime.timedelta(seconds=rnd.randint(0, 50_000))
        rows.append((van, i, ts, 3 if van == "a" else -4, rnd.randint(1, 9), 40 if van == "a" else 25))
    return spark.createDataFrame(rows, "van string, call_id bigint, ts timestamp_ntz, start bigint, amount bigint, cap bigint")


def _sequential(rows, increasing):
    level = {}
    out = {}
    for van, cid, ts, start, amount, cap in sorted(rows, key=lambda r: (r[2], r[1])):
        lv = level.setdefault(van, start)
        new = lv + amount if increasing else lv - amount
        ok = new <= cap if increasing else new >= 0
        if ok:
            level[van] = new
        out[cid] = ok
    return out


def test_chunked_fold_matches_sequential(spark):
    df = _calls(spark, 3000, 7)
    rows = [tuple(r) for r in df.collect()]
    loads = df.withColumnRenamed("amount", "d")
    got = dict(fold_levels(loads, ["van"], "start", "d", None, "cap", hot_calls=500, chunk_calls=200).collect())
    assert got == _sequential(rows, True)
    sells = df.selectExpr("*", "-amount as d", "cast(0 as bigint) as floor", "cap + 1000 as start2")
    got = dict(
        fold_levels(sells, ["van"], "start2", "d", "floor", None, hot_calls=500, chunk_calls=200).collect()
    )
    want = _sequential([(v, c, t, cap + 1000, a, cap) for v, c, t, s, a, cap in rows], False)
    assert got == want


def test_chunked_fold_of_a_huge_stock(spark):
    df = _calls(spark, 1500, 8)
    rows = [tuple(r) for r in df.collect()]
    for stock in (10**9, 2_000):  # never sold out, and sold out in a later chunk
        sells = df.selectExpr("van", "call_id", "ts", f"bigint({stock}) as stock", "-amount as d", "bigint(0) as floor")
        got = dict(fold_levels(sells, ["van"], "stock", "d", "floor", None, hot_calls=300, chunk_calls=200).collect())
        assert got == _sequential([(v, c, t, stock, a, cap) for v, c, t, _, a, cap in rows], False)
