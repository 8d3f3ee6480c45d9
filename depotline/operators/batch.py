"""Building blocks for deciding a batch of ordered requests against a state.

A batch is decided as if its calls ran one at a time in order of (ts, call_id),
each against the state left by the earlier accepted calls; a rejected call
changes nothing and gets the first check that failed as its reason. Rather
than replaying calls one by one, each operator separates the checks the batch
cannot affect (evaluated once with joins) from the few that it can, and
resolves those with the cheapest exact strategy:

* first valid call per key wins (`first_valid_per_key`);
* conflict rounds when a call claims two or more keys (`decide_by_rounds`);
* a fold over each key's calls when a quantity runs up or down (`fold_levels`).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotline.sources.state import State, cut_lineage, one_spelling, shared_folder

OUTCOME_COLUMNS = ("call_id", "accepted", "reason")


@dataclass
class BatchResult:
    """The state after the batch and one outcome row per call."""

    state: State
    outcomes: DataFrame


def any_of(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def is_true(cond: Column) -> Column:
    """NULL-safe truth: a check that evaluates to NULL does not fire."""
    return F.coalesce(cond, F.lit(False))


def first_failing(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check whose condition is true, else NULL."""
    return F.coalesce(*[F.when(is_true(cond), F.lit(name)) for name, cond in checks])


def null_argument(*names: str) -> Column:
    return any_of([F.col(n).isNull() for n in names])


def too_long(limits: dict[str, int]) -> Column:
    return any_of([F.length(F.col(n)) > F.lit(limit) for n, limit in limits.items()])


def flag(df: DataFrame, keys: DataFrame, on: list[tuple[str, str]], name: str) -> DataFrame:
    """Add boolean `name`: whether the row's values occur among `keys`.

    `on` pairs a column of `df` with a column of `keys`. The key side is made
    distinct first, so the join can never duplicate rows of `df`; rows with a
    NULL key get false.
    """
    right = keys.select(*[F.col(k).alias(f"_{name}_{i}") for i, (_, k) in enumerate(on)]).distinct()
    right = right.withColumn(f"_{name}_hit", F.lit(True))
    cond = reduce(
        lambda a, b: a & b,
        [F.col(c) == F.col(f"_{name}_{i}") for i, (c, _) in enumerate(on)],
    )
    joined = df.join(right, cond, "left")
    return joined.withColumn(name, F.coalesce(F.col(f"_{name}_hit"), F.lit(False))).drop(
        *[f"_{name}_{i}" for i in range(len(on))], f"_{name}_hit"
    )


def lookup(df: DataFrame, table: DataFrame, on: list[tuple[str, str]], values: dict[str, Column]) -> DataFrame:
    """Left join single values of `table` onto `df` by key.

    The table is first reduced to one row per key (the minimum of each value,
    which is the value itself when keys are unique), so a repeated key in the
    table cannot duplicate requests.
    """
    keyed = table.groupBy(*[F.col(k).alias(f"_lk_{i}") for i, (_, k) in enumerate(on)]).agg(
        *[F.min(expr).alias(name) for name, expr in values.items()]
    )
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_lk_{i}") for i, (c, _) in enumerate(on)])
    return df.join(keyed, cond, "left").drop(*[f"_lk_{i}" for i in range(len(on))])


def first_valid_per_key(df: DataFrame, key: list[str], ok: Column, out: str) -> DataFrame:
    """Add `out`: the order key of the first call per `key` for which `ok` holds.

    A grouped minimum (partially aggregated before the shuffle, so a hot key
    costs one row per partition) joined back to the batch.
    """
    firsts = df.where(is_true(ok)).groupBy(*key).agg(F.min("ord").alias(out))
    return df.join(firsts, key, "left")


def earlier(col: str) -> Column:
    """True when a call comes after the order key held in `col`."""
    return F.col(col).isNotNull() & (F.col("ord") > F.col(col))


def sum_of_others(df: DataFrame, key: str, own: str, value: str, out: str) -> DataFrame:
    """Add `out`: the sum of `value` over earlier rows, by (ord, _kind), with the same `key` but another `own` value.

    A busy key is summed in two levels, so that it is spread over as many tasks as it
    has days: within each day by windows over its rows, and across days over one
    row per day and `own` value.
    """
    days = df.withColumn("_day", F.datediff(F.to_date("ord.ts"), F.lit("1970-01-01")))

    def others(columns: list[str], order: list[str], total: str, first: int, last: int, by_range: bool) -> Column:
        sums = []
        for part in ([key, *columns], [key, *columns, own]):
            window = Window.partitionBy(*part).orderBy(*order)
            frame = window.rangeBetween(first, last) if by_range else window.rowsBetween(first, last)
            sums.append(F.coalesce(F.sum(total).over(frame), F.lit(0)))
        return sums[0] - sums[1]

    start = Window.unboundedPreceding
    per_day = days.groupBy(key, own, "_day").agg(F.sum(value).alias("_sum"))
    before = per_day.select(key, own, "_day", others([], ["_day"], "_sum", start, -1, True).alias("_before"))
    today = days.withColumn("_today", others(["_day"], ["ord", "_kind"], value, start, 0, False))
    return today.join(before, [key, own, "_day"]).withColumn(out, F.col("_before") + F.col("_today")).drop("_day", "_before", "_today")


def min_order_other(
    df: DataFrame, rows: DataFrame, group: str, distinct: str, out: str
) -> DataFrame:
    """Add `out`: the least `ord` among `rows` with the same `group` value but a
    different `distinct` value than the row of `df`.

    Each group keeps its first row and the first row with another `distinct`
    value; whichever of the two differs from the asking row is the answer.
    """
    g = rows.where(F.col(group).isNotNull())
    first = g.groupBy(group).agg(F.min(F.struct("ord", distinct)).alias("_f"))
    second = (
        g.join(first, group)
        .where(F.col(distinct) != F.col(f"_f.{distinct}"))
        .groupBy(group)
        .agg(F.min("ord").alias("_s"))
    )
    both = first.join(second, group, "left").select(
        F.col(group).alias(f"_{out}_g"),
        F.col("_f.ord").alias(f"_{out}_fo"),
        F.col(f"_f.{distinct}").alias(f"_{out}_fd"),
        F.col("_s").alias(f"_{out}_so"),
    )
    joined = df.join(both, F.col(group) == F.col(f"_{out}_g"), "left")
    value = F.when(F.col(f"_{out}_g").isNull(), F.lit(None)).when(
        F.col(f"_{out}_fd") != F.col(distinct), F.col(f"_{out}_fo")
    ).otherwise(F.col(f"_{out}_so"))
    return joined.withColumn(out, value).drop(f"_{out}_g", f"_{out}_fo", f"_{out}_fd", f"_{out}_so")


@dataclass(frozen=True)
class Claim:
    """A key a call claims. `cols` must be equal for two calls to conflict;
    with `differ`, they conflict only when that column differs as well."""

    cols: tuple[str, ...]
    differ: str | None = None


def decide_by_rounds(pending: DataFrame, claims: list[Claim]) -> DataFrame:
    """Accepted calls among `pending` (which passed every check the batch
    cannot affect), when accepting a call rules out later calls sharing a claim.

    Each round accepts every call that is the earliest pending call on all of
    its claims (no earlier call could still block it), then rejects the
    pending calls that conflict with one just accepted. Equal to deciding the
    calls one at a time; the number of rounds is the longest chain of
    conflicting calls, not the batch size. Rounds are written to the shared
    checkpoint folder so the plan stays flat.
    """
    spark = pending.sparkSession
    shared_folder(spark)
    pending = pending.transform(cut_lineage)
    accepted_parts = []
    while not pending.isEmpty():
        scored = pending
        free_conds = []
        for i, claim in enumerate(claims):
            if claim.differ is None:
                firsts = pending.groupBy(*claim.cols).agg(F.min("ord").alias(f"_m{i}"))
                scored = scored.join(firsts, list(claim.cols), "left")
                free_conds.append(
                    any_of([F.col(c).isNull() for c in claim.cols]) | (F.col("ord") == F.col(f"_m{i}"))
                )
            else:
                (group,) = claim.cols
                scored = min_order_other(scored, pending, group, claim.differ, f"_m{i}")
                free_conds.append(F.col(f"_m{i}").isNull() | (F.col("ord") < F.col(f"_m{i}")))
        free = scored.where(reduce(lambda a, b: a & b, free_conds)).select(*pending.columns).transform(cut_lineage)
        accepted_parts.append(free)
        rest = pending.join(free.select("call_id"), "call_id", "left_anti")
        for claim in claims:
            if claim.differ is None:
                blocked = free.where(~any_of([F.col(c).isNull() for c in claim.cols])).select(*claim.cols).distinct()
                rest = rest.join(blocked, list(claim.cols), "left_anti")
            else:
                (group,) = claim.cols
                taken = free.where(F.col(group).isNotNull()).select(
                    F.col(group).alias("_tg"), F.col(claim.differ).alias("_td")
                )
                clash = rest.join(
                    taken, (F.col(group) == F.col("_tg")) & (F.col(claim.differ) != F.col("_td")), "left_semi"
                )
                rest = rest.join(clash.select("call_id"), "call_id", "left_anti")
        pending = rest.transform(cut_lineage)
    if not accepted_parts:
        return pending
    return reduce(lambda a, b: a.unionByName(b), accepted_parts)


def _within(level: int, low: float, high: float) -> bool:
    return (np.isnan(low) or level >= low) and (np.isnan(high) or level <= high)


def _scan_levels(pdf: pd.DataFrame, start: str, delta: str, level: int | None = None) -> pd.DataFrame:
    """Fold one key's (or one chunk's) sorted calls from `level` (or the stored start)."""
    pdf = pdf.sort_values(["ts", "call_id"], kind="mergesort")
    if level is None:
        first = pdf[start].iloc[0]
        level = 0 if pd.isna(first) else int(first)
    deltas = pdf[delta].to_numpy(dtype=np.int64)
    lows = pdf["_low"].to_numpy(dtype=float, na_value=np.nan)
    highs = pdf["_high"].to_numpy(dtype=float, na_value=np.nan)
    fits = np.zeros(len(pdf), dtype=bool)
    for i in range(len(pdf)):
        new = level + int(deltas[i])
        if _within(new, lows[i], highs[i]):
            fits[i] = True
            level = new
    return pd.DataFrame({"call_id": pdf["call_id"].to_numpy(), "fits": fits})


def _scan_sorted(data: DataFrame, key: list[str], start: str, delta: str) -> DataFrame:
    """Fold every key's calls in one pass over key-partitioned, sorted data.

    Rows are shuffled by key and sorted by (key, ts, call_id) within each
    partition; a pandas scan then walks the Arrow batches in order, carrying
    the current key and level across batch boundaries, so no key's calls are
    ever gathered into one frame.
    """
    ordered = data.repartition(*key).sortWithinPartitions(*key, "ts", "call_id")

    def scan(batches):
        current, level = None, 0
        for pdf in batches:
            keys = list(zip(*[pdf[k].tolist() for k in key]))
            starts = pdf[start].tolist()
            deltas = pdf[delta].to_numpy(dtype=np.int64)
            lows = pdf["_low"].to_numpy(dtype=float, na_value=np.nan)
            highs = pdf["_high"].to_numpy(dtype=float, na_value=np.nan)
            fits = np.zeros(len(pdf), dtype=bool)
            for i, k in enumerate(keys):
                if k != current:
                    current = k
                    level = 0 if pd.isna(starts[i]) else int(starts[i])
                new = level + int(deltas[i])
                if _within(new, lows[i], highs[i]):
                    fits[i] = True
                    level = new
            yield pd.DataFrame({"call_id": pdf["call_id"].to_numpy(), "fits": fits})

    return ordered.mapInPandas(scan, "call_id bigint, fits boolean")


def fold_levels(
    calls: DataFrame,
    key: list[str],
    start: str,
    delta: str,
    low: str | None,
    high: str | None,
    hot_calls: int = 200_000,
    chunk_calls: int = 50_000,
) -> DataFrame:
    """Decide calls that move a per-key level, in order, within bounds.

    Each key's level starts at `start`; a call moving it by `delta` is accepted
    when the new level stays within [`low`, `high`] (a NULL or absent bound is
    open), and a rejected call leaves the level unchanged. Returns
    (call_id, fits).

    Keys with at most `hot_calls` calls are folded by one streaming scan over
    key-sorted partitions (`_scan_sorted`). Hotter keys are split into time chunks of about `chunk_calls` calls
    and decided exactly in parallel: each chunk first computes its transfer
    table (end level for every start level near enough to the bound for a call
    to be rejected; from any other level all its calls fit), the tables of one
    key are composed in order to give every chunk its start level, and then
    every chunk is folded from that level.
    """
    cols = list(key) + ["call_id", "ts", start, delta]
    for name, col in (("_low", low), ("_high", high)):
        calls = calls.withColumn(name, F.lit(None).cast("bigint") if col is None else F.col(col))
    data = one_spelling(calls.select(*cols, "_low", "_high"), *[[k] for k in key])

    sizes = data.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_t0"), F.max("ts").alias("_t1"))
    hot = sizes.where(F.col("_n") > hot_calls)
    plain = data.join(hot.select(*key), key, "left_anti")
    decided = _scan_sorted(plain, key, start, delta)
    if hot.isEmpty():
        return decided
    return decided.unionByName(_fold_hot_keys(data.join(hot, key), key, start, delta, chunk_calls))


def _fold_hot_keys(data: DataFrame, key: list[str], start: str, delta: str, chunk_calls: int) -> DataFrame:
    """Exact chunked fold for keys too hot for one task (see `fold_levels`)."""
    span = F.expr("timestampdiff(MICROSECOND, _t0, _t1)") + F.lit(1)
    pieces = F.ceil(F.col("_n") / F.lit(chunk_calls))
    chunk = F.floor(F.expr("timestampdiff(MICROSECOND, _t0, ts)") * pieces / span).cast("bigint")
    chunked = data.withColumn("_chunk", chunk).drop("_n", "_t0", "_t1")
    # Possible levels lie between the start and the bound the calls move toward.
    edge = F.coalesce(F.col("_high"), F.col("_low"))
    bounds = chunked.groupBy(*key).agg(
        F.least(F.min(start), F.min(edge)).alias("_lo"), F.greatest(F.max(start), F.max(edge)).alias("_hi")
    )
    chunked = chunked.join(bounds, key)

    def table(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["ts", "call_id"], kind="mergesort")
        lo, hi = int(pdf["_lo"].iloc[0]), int(pdf["_hi"].iloc[0])
        lows = pdf["_low"].to_numpy(dtype=float, na_value=np.nan)
        highs = pdf["_high"].to_numpy(dtype=float, na_value=np.nan)
        # Levels that all calls together cannot move to a bound need no entry.
        reach = int(pdf[delta].abs().sum())
        if np.isnan(lows).all() and np.isnan(highs).all():
            hi = lo - 1
        elif np.isnan(highs).all():
            hi = min(hi, int(np.nanmax(lows)) + reach)
        elif np.isnan(lows).all():
            lo = max(lo, int(np.nanmin(highs)) - reach)
        levels = np.arange(lo, hi + 1, dtype=np.int64)
        for d, lw, hg in zip(pdf[delta].to_numpy(dtype=np.int64), lows, highs):
            new = levels + d
            ok = np.ones(len(levels), dtype=bool)
            if not np.isnan(lw):
                ok &= new >= lw
            if not np.isnan(hg):
                ok &= new <= hg
            levels = np.where(ok, new, levels)
        out = {k: [pdf[k].iloc[0]] for k in key}
        out.update({"_chunk": [int(pdf["_chunk"].iloc[0])], "_lo": [lo], "_table": [levels], "_all": [int(pdf[delta].sum())]})
        return pd.DataFrame(out)

    key_schema = ", ".join(f"{k} {data.schema[k].dataType.simpleString()}" for k in key)
    tables = chunked.groupBy(*key, "_chunk").applyInPandas(
        table, f"{key_schema}, _chunk bigint, _lo bigint, _table array<bigint>, _all bigint"
    )
    starts_in = tables.join(chunked.groupBy(*key).agg(F.min(start).alias("_s0")), key)

    def compose(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_chunk")
        level = int(pdf["_s0"].iloc[0])
        begins = []
        for lo, tab, all_calls in zip(pdf["_lo"], pdf["_table"], pdf["_all"]):
            begins.append(level)
            inside = 0 <= level - int(lo) < len(tab)
            level = int(tab[level - int(lo)]) if inside else level + int(all_calls)
        out = {k: pdf[k].to_numpy() for k in key}
        out.update({"_chunk": pdf["_chunk"].to_numpy(), "_begin": begins})
        return pd.DataFrame(out)

    begins = starts_in.groupBy(*key).applyInPandas(compose, f"{key_schema}, _chunk bigint, _begin bigint")

    def rescan(pdf: pd.DataFrame) -> pd.DataFrame:
        return _scan_levels(pdf, start, delta, int(pdf["_begin"].iloc[0]))

    return chunked.join(begins, key + ["_chunk"]).groupBy(*key, "_chunk").applyInPandas(
        rescan, "call_id bigint, fits boolean"
    )
