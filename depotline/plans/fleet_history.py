"""What the fleet looked like over time: who controlled each van, where vans stood without fuel to get home,
and how many stood in one place at once.

The state keeps only the present, so both are rebuilt from decided calls. Changes are
first ordered within each day of a van, then across its days, so that a van named
by a large share of all calls is spread over as many tasks as the log has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotline.functions.fuel import fuel_for_labels
from depotline.sources.state import State, cut_lineage

#: Stands for the moment of the snapshot, before all calls.
_START = "0001-01-01"


def _beside(changes: DataFrame, value: str, out: str, later: bool) -> DataFrame:
    """Add `out`: a struct with the `value` of the van's next change (`later`) or the one before; NULL if there is none."""
    van, kept = ["id", "tag"], F.struct(F.col(value).alias("value"))
    step = F.lead if later else F.lag
    nearest = (F.min_by if later else F.max_by)(kept, "at")
    days = changes.groupBy(*van, "day").agg(nearest.alias("_edge"))
    days = days.select(*van, "day", step("_edge").over(Window.partitionBy(*van).orderBy("day")).alias("_other_day"))
    within = changes.withColumn("_same_day", step(kept).over(Window.partitionBy(*van, "day").orderBy("at")))
    return within.join(days, [*van, "day"]).withColumn(out, F.coalesce("_same_day", "_other_day")).drop("_same_day", "_other_day")


def van_control_history(state: State, takeovers: DataFrame) -> DataFrame:
    """One row per van and longest unbroken period with one controller (`driven_by`, which may be NULL).

    `takeovers` holds the accepted takeover calls. A van's first period has no `valid_from`,
    its last no `valid_to`. Of several takeovers at one moment the last counts.
    """
    taken = takeovers.groupBy("id", "tag", "ts").agg(F.max_by("username", "call_id").alias("driven_by"))
    snapshot = state["vans"].groupBy("id", "tag").agg(F.min("driven_by").alias("driven_by"))
    changes = snapshot.unionByName(taken, allowMissingColumns=True)
    at = F.coalesce("ts", F.lit(_START).cast(takeovers.schema["ts"].dataType))
    changes = cut_lineage(changes.withColumn("at", at).withColumn("day", F.to_date("at")))
    before = _beside(changes, "driven_by", "before", later=False)
    begins = cut_lineage(before.where(F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("driven_by"))).drop("before"))
    periods = _beside(begins, "ts", "after", later=True)
    return periods.select("id", "tag", "driven_by", F.col("ts").alias("valid_from"), F.col("after.value").alias("valid_to"))


def stranded_vans_daily(state: State, moves: DataFrame) -> DataFrame:
    """Per day with an accepted drive: the vans that ended it with less fuel than the way home costs.

    `moves` holds the accepted drive and refuel calls. They become one version of a van per
    day on which it changed, and each version holds until the next one. Vans whose way home is unknown are absent.
    """
    day = F.to_date("ts").alias("day")
    moves = cut_lineage(moves.select("id", "tag", day, "ts", "call_id", "destination", "more_fuel", "fuel_used"))
    days = moves.where("destination is not null").select("day").distinct()
    first, last = days.agg(F.min("day"), F.max("day")).first()
    arrived = F.when(F.col("destination").isNotNull(), F.struct("ts", "call_id"))
    changed = moves.groupBy("id", "tag", "day").agg(
        F.max_by("destination", arrived).alias("located_at"),
        F.sum(F.coalesce("more_fuel", F.lit(0)) - F.coalesce("fuel_used", F.lit(0))).alias("fuel"),
    )
    snapshot = state["vans"].groupBy("id", "tag").agg(F.min("located_at").alias("located_at"), F.min("fuel").alias("fuel"))
    order = Window.partitionBy("id", "tag").orderBy("day")
    versions = snapshot.withColumn("day", F.lit(_START).cast("date")).unionByName(changed).select(
        "id", "tag", F.last("located_at", ignorenulls=True).over(order).alias("located_at"),
        F.sum("fuel").over(order).alias("fuel"), F.col("day").alias("since"), F.lead("day").over(order).alias("until"),
    )
    homes = state["delivery_services"].groupBy("id").agg(F.min("home_base").alias("home_base"))
    stranded = fuel_for_labels(versions.join(homes, "id"), "located_at", "home_base", state["locations"], "fuel_home").where("fuel < fuel_home")
    begin = F.greatest("since", F.lit(first).cast("date"))
    end = F.least(F.date_sub("until", 1), F.lit(last).cast("date"))
    listed = stranded.withColumn("begin", begin).withColumn("end", end).where("begin <= end")
    listed = listed.withColumn("day", F.explode(F.sequence("begin", "end"))).join(days, "day", "left_semi")
    return listed.select("day", "id", "tag", "located_at", "fuel", "fuel_home")


def parking_pressure(drives: DataFrame) -> DataFrame:
    """Per destination and hour: drive calls refused because the place was full (`drives` holds calls with their `reason`)."""
    hour = F.window("ts", "1 hour")["start"].alias("hour")  # date_trunc would apply the session's zone
    full = drives.where("reason = 'no_space'").select(F.col("destination").alias("label"), hour)
    return full.groupBy("label", "hour").agg(F.count(F.lit(1)).alias("refused"))


def parking_needed(state: State, drives: DataFrame) -> DataFrame:
    """Per location: the most vans that stood there at once, in the snapshot or after any drive, and the places missing for them.

    `drives` holds the drive calls accepted while parking had no limit. Arrivals and
    departures are added up within each day of a location, then across its days.
    """
    vans = state["vans"].groupBy("id", "tag").agg(F.min("located_at").alias("place"))
    start = F.struct(F.lit(_START).cast(drives.schema["ts"].dataType).alias("ts"), F.lit(0).cast("bigint").alias("call_id"))
    stays = vans.withColumn("at", start).unionByName(drives.select("id", "tag", F.col("destination").alias("place"), F.struct("ts", "call_id").alias("at")))
    stays = _beside(cut_lineage(stays.withColumn("day", F.to_date("at.ts"))), "place", "before", later=False)
    ends = F.explode(F.array(*(F.struct(F.col(c).alias("label"), F.lit(n).alias("change")) for c, n in (("place", 1), ("before.value", -1)))))
    changes = stays.select("day", "at", ends.alias("end")).where("end.label is not null").groupBy("end.label", "day", "at").agg(F.sum("end.change").alias("change"))
    parked = changes.withColumn("parked", F.sum("change").over(Window.partitionBy("label", "day").orderBy("at")))
    days = parked.groupBy("label", "day").agg(F.sum("change").alias("change"), F.max("parked").alias("most"))
    before = F.sum("change").over(Window.partitionBy("label").orderBy("day")) - F.col("change")
    most = days.select("label", (before + F.col("most")).alias("most")).groupBy("label").agg(F.max("most").alias("most"))
    needed = F.greatest(F.coalesce("most", F.lit(0)), F.lit(0)).cast("bigint")
    counted = state["locations"].select("label", F.col("space").cast("bigint")).join(most, "label", "left").withColumn("needed", needed)
    missing = F.greatest(F.coalesce(F.col("needed") - F.col("space"), F.lit(0)), F.lit(0)).cast("bigint")
    return counted.select("label", "space", "needed", missing.alias("missing"))
