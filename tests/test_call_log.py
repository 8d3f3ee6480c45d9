"""Log analytics against brute-force computations over the deduplicated log."""

from __future__ import annotations

import collections
import datetime
import math
import os

import pytest

from depotline import jobs
from depotline.operators import intake
from depotline.schema import CALLS_SCHEMA, VAN_OPERATIONS
from tests import sequential_model
from tests.helpers import assert_same_rows, spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def logs(data_root):
    return {f: sequential_model.intake(os.path.join(data_root, f)) for f in FOLDERS}


def _van_calls(calls):
    return [
        c for c in calls
        if c["valid"] and c["proc"] in VAN_OPERATIONS and c["params"]["id"] is not None and c["params"]["tag"] is not None
    ]


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_deliveries(spark, data_root, folder):
    rows = sequential_model.read_rows(os.path.join(data_root, folder), "calls")
    copies = collections.Counter(r["call_id"] for r in rows)
    procs = {r["call_id"]: r["proc"] for r in rows}
    want = [(cid, procs[cid], n) for cid, n in copies.items() if n >= 2]
    assert_same_rows(spark_rows(jobs.duplicate_deliveries(spark, os.path.join(data_root, folder))), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_call_intake(spark, data_root, folder, logs):
    want = [(c["call_id"], c["ts"].isoformat(), c["received"].isoformat(), c["proc"], c["args"], c["valid"], c["problem"])
            for c in logs[folder]]
    assert_same_rows(spark_rows(jobs.call_intake(spark, os.path.join(data_root, folder))), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_call_report(spark, data_root, folder, logs):
    acc = {}
    for c in logs[folder]:
        key = (c["ts"].date().isoformat(), c["proc"])
        delay = c["received"] - c["ts"]
        calls, late, longest = acc.get(key, (0, 0, None))
        secs = math.floor(delay.total_seconds())
        acc[key] = (calls + 1, late + (delay > datetime.timedelta(hours=1)), secs if longest is None else max(longest, secs))
    want = [k + v for k, v in acc.items()]
    assert_same_rows(spark_rows(jobs.late_call_report(spark, os.path.join(data_root, folder))), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_hot_vans(spark, data_root, folder, logs):
    counts = collections.Counter((c["params"]["id"], c["params"]["tag"]) for c in _van_calls(logs[folder]))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0].encode(), kv[0][1]))[:20]
    want = [(i + 1, k[0], k[1], n) for i, (k, n) in enumerate(ranked)]
    assert_same_rows(spark_rows(jobs.hot_vans(spark, os.path.join(data_root, folder))), want, ordered=False)


@pytest.mark.parametrize("folder", FOLDERS)
def test_hot_vans_approx_bounds(spark, data_root, folder, logs):
    counts = collections.Counter((c["params"]["id"], c["params"]["tag"]) for c in _van_calls(logs[folder]))
    total = sum(counts.values())
    got = {(r[0], r[1]): r[2] for r in spark_rows(jobs.hot_vans_approx(spark, os.path.join(data_root, folder)))}
    for van, n in counts.items():
        if n >= 0.01 * total:
            assert van in got
        if n < 0.005 * total:
            assert van not in got
    for van, approx in got.items():
        assert abs(approx - counts[van]) <= 0.001 * total


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_distincts_within_five_percent(spark, data_root, folder, logs):
    data = os.path.join(data_root, folder)
    dests = collections.defaultdict(set)
    for c in logs[folder]:
        p = c["params"]
        if c["valid"] and c["proc"] == "drive_van" and p["id"] is not None and p["destination"] is not None:
            dests[p["id"]].add(p["destination"])
    got = dict(spark_rows(jobs.approx_distinct_destinations(spark, data)))
    assert set(got) == set(dests)
    for k, v in dests.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v)
    vans = collections.defaultdict(set)
    for c in _van_calls(logs[folder]):
        vans[c["ts"].date().isoformat()].add((c["params"]["id"], c["params"]["tag"]))
    got = dict(spark_rows(jobs.approx_daily_active_vans(spark, data)))
    assert set(got) == set(vans)
    for k, v in vans.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_purchase_quantiles_ranks(spark, data_root, folder, logs):
    per_day = collections.defaultdict(list)
    for c in logs[folder]:
        q = c["params"]["quantity"] if c["valid"] and c["proc"] == "purchase_product" else None
        if q is not None and q > 0:
            per_day[c["ts"].date().isoformat()].append(q)
    rows = spark_rows(jobs.approx_purchase_quantiles(spark, os.path.join(data_root, folder)))
    assert {r[0] for r in rows} == set(per_day)
    for day, n, *qs in rows:
        values = sorted(per_day[day])
        assert n == len(values)
        for q, v in zip((0.5, 0.9, 0.99), qs):
            exact_rank = math.ceil(q * n)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= exact_rank <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_van_call_sessions(spark, data_root, folder, logs):
    per_van = collections.defaultdict(list)
    for c in _van_calls(logs[folder]):
        per_van[(c["params"]["id"], c["params"]["tag"])].append(c["ts"])
    want = []
    for van, stamps in per_van.items():
        stamps.sort()
        start = prev = stamps[0]
        n = 1
        for ts in stamps[1:]:
            if ts - prev > datetime.timedelta(minutes=30):
                want.append(van + (start.isoformat(), prev.isoformat(), n))
                start, n = ts, 0
            n += 1
            prev = ts
        want.append(van + (start.isoformat(), prev.isoformat(), n))
    assert_same_rows(spark_rows(jobs.van_call_sessions(spark, os.path.join(data_root, folder))), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_requested_demand_daily(spark, data_root, folder, logs):
    acc = collections.defaultdict(lambda: [0, 0])
    for c in logs[folder]:
        p = c["params"]
        if c["valid"] and c["proc"] == "purchase_product" and p["long_name"] is not None and (p["quantity"] or 0) > 0:
            acc[(p["long_name"], c["ts"].date().isoformat())][0] += 1
            acc[(p["long_name"], c["ts"].date().isoformat())][1] += p["quantity"]
    want = [k + tuple(v) for k, v in acc.items()]
    assert_same_rows(spark_rows(jobs.requested_demand_daily(spark, os.path.join(data_root, folder))), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fuel_required(spark, data_root, folder, logs):
    data = os.path.join(data_root, folder)
    locs = {l["label"]: l for l in sequential_model.read_rows(data, "locations")}
    vans = {(v["id"], v["tag"]): v["located_at"] for v in sequential_model.read_rows(data, "vans")}
    want = []
    for c in logs[folder]:
        if c["valid"] and c["proc"] == "drive_van":
            p = c["params"]
            dep = vans.get((p["id"], p["tag"]))
            arr = p["destination"]
            want.append((c["call_id"], dep, arr, sequential_model.fuel(locs, dep, arr)))
    assert_same_rows(spark_rows(jobs.fuel_required(spark, data)), want)


def test_demand_forecast_trailing_mean(spark, data_root, logs):
    data = os.path.join(data_root, "sf0.01")
    places = {b["long_name"]: b["location"] for b in sequential_model.read_rows(data, "businesses")}
    known = {p["barcode"] for p in sequential_model.read_rows(data, "products")}
    buys = [c for c in logs["sf0.01"] if c["valid"] and c["proc"] == "purchase_product"
            and (c["params"]["quantity"] or 0) > 0 and c["params"]["long_name"] in places
            and c["params"]["barcode"] in known]
    last = max(c["ts"] for c in buys).date()
    weeks = collections.defaultdict(lambda: collections.Counter())
    for c in buys:
        key = (c["params"]["barcode"], places[c["params"]["long_name"]])
        weeks[key][(last - c["ts"].date()).days // 7] += c["params"]["quantity"]
    got = {(r["barcode"], r["location"]): r for r in jobs.demand_forecast(spark, data).collect()}
    assert set(got) == set(weeks)
    for key, w in weeks.items():
        assert got[key]["last_week_packages"] == w.get(0, 0)
        assert abs(got[key]["forecast_packages"] - sum(w.get(i, 0) for i in range(4)) / 4) < 1e-9


def test_calls_are_not_sorted_before_they_move_to_their_copies(spark):
    at = datetime.datetime(2026, 3, 2, 8)
    calls = spark.createDataFrame([(n % 2, at, at, "add_product", "{}") for n in range(4)], CALLS_SCHEMA)
    kept = intake.deduplicate_calls(calls)
    before_move = kept._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)[1]
    assert "Aggregate" not in before_move and "Sort" not in before_move
    assert sorted(row["call_id"] for row in kept.collect()) == [0, 1]
