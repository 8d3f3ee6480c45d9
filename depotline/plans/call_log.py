"""Reports over the operation log itself: delivery quality, demand and activity.

They read the deduplicated, checked calls of `operators.intake` (or the raw
log where the contract counts deliveries) and aggregate with built-in
functions. The approximate ones use Spark's mergeable sketches
(HyperLogLog++ and the Greenwald-Khanna quantile summary), which combine
map-side like any partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotline.functions.fuel import fuel_for_labels
from depotline.schema import VAN_OPERATIONS
from depotline.sources.state import State


def _delay_micros() -> F.Column:
    return F.expr("timestampdiff(MICROSECOND, ts, received)")


def duplicate_deliveries(calls: DataFrame) -> DataFrame:
    """Calls delivered more than once, with the number of copies."""
    return (
        calls.groupBy("call_id")
        .agg(F.first("proc").alias("proc"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def late_call_report(checked: DataFrame) -> DataFrame:
    """Per day and operation name: calls, calls over an hour late, longest delay."""
    delay = _delay_micros()
    return checked.groupBy(F.to_date("ts").alias("day"), "proc").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(delay > F.lit(3_600_000_000), 1)).alias("late_calls"),
        F.max(F.floor(delay / F.lit(1_000_000))).cast("bigint").alias("max_delay_seconds"),
    )


def van_calls(checked: DataFrame) -> DataFrame:
    """Valid calls naming a van by a non-null (id, tag)."""
    return checked.where(
        F.col("valid")
        & F.col("proc").isin(*VAN_OPERATIONS)
        & F.col("id").isNotNull()
        & F.col("tag").isNotNull()
    )


def hot_vans(checked: DataFrame, limit: int = 20) -> DataFrame:
    """The vans named by the most calls, ranked without ties."""
    order = [F.col("calls").desc(), F.col("id").asc(), F.col("tag").asc()]
    counts = van_calls(checked).groupBy("id", "tag").agg(F.count(F.lit(1)).alias("calls"))
    top = counts.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), "id", "tag", "calls"
    )


def hot_vans_approx(checked: DataFrame, share: float = 0.01) -> DataFrame:
    """Vans receiving at least `share` of all van calls.

    Counts are per-van partial aggregates merged after the shuffle, so they are
    exact; the reported set is every van at or above the threshold.
    """
    counts = van_calls(checked).groupBy("id", "tag").agg(F.count(F.lit(1)).alias("approx_calls"))
    total = counts.agg(F.sum("approx_calls")).first()[0] or 0
    return counts.where(F.col("approx_calls") >= F.lit(share * total))


def approx_distinct_destinations(checked: DataFrame) -> DataFrame:
    """Per service id: estimated number of distinct requested destinations."""
    drives = checked.where(
        F.col("valid") & (F.col("proc") == "drive_van") & F.col("id").isNotNull() & F.col("destination").isNotNull()
    )
    return drives.groupBy("id").agg(
        F.approx_count_distinct("destination", rsd=0.01).cast("bigint").alias("approx_destinations")
    )


def approx_purchase_quantiles(checked: DataFrame) -> DataFrame:
    """Per day: exact number of purchase requests and approximate quantity quantiles."""
    buys = checked.where(F.col("valid") & (F.col("proc") == "purchase_product") & (F.col("quantity") > 0))
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], 10_000)
    return (
        buys.groupBy(F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
        .select(
            "day",
            "calls",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def approx_daily_active_vans(checked: DataFrame) -> DataFrame:
    """Per day: estimated number of distinct vans named by calls."""
    return van_calls(checked).groupBy(F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct(F.xxhash64("id", "tag"), rsd=0.01).cast("bigint").alias("approx_vans")
    )


def van_call_sessions(checked: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each van's calls split into sessions at gaps of more than `gap_minutes` of quiet."""
    per_van = Window.partitionBy("id", "tag").orderBy("ts", "call_id")
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    marked = van_calls(checked).select("id", "tag", "ts", "call_id").withColumn(
        "_new", F.when(F.col("ts") > F.lag("ts").over(per_van) + gap, 1).otherwise(0)
    )
    numbered = marked.withColumn("_session", F.sum("_new").over(per_van.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("id", "tag", "_session").agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("calls"),
    ).drop("_session")


def requested_demand_daily(checked: DataFrame) -> DataFrame:
    """Per business name and day: purchase requests and packages asked for."""
    buys = checked.where(
        F.col("valid")
        & (F.col("proc") == "purchase_product")
        & F.col("long_name").isNotNull()
        & (F.col("quantity") > 0)
    )
    return buys.groupBy("long_name", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("quantity").alias("quantity")
    )


def fuel_required(checked: DataFrame, state: State) -> DataFrame:
    """Fuel cost of every requested trip, from the van's current place to the destination."""
    drives = checked.where(F.col("valid") & (F.col("proc") == "drive_van")).select(
        "call_id", "id", "tag", "destination"
    )
    places = state["vans"].groupBy("id", "tag").agg(F.min("located_at").alias("departure"))
    legs = drives.join(places, ["id", "tag"], "left").withColumnRenamed("destination", "arrival")
    return fuel_for_labels(legs, "departure", "arrival", state["locations"], "fuel").select(
        "call_id", "departure", "arrival", "fuel"
    )
