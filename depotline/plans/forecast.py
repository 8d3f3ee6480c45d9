"""Next week's requested packages per product and business location.

Purchase requests (accepted or not) are demand. They are bucketed into weeks
counted back from the last request, so week 0 is the most recent seven days.
For every (barcode, location) seen, the forecast for the coming week is the
mean over the trailing `window` weeks (weeks without requests count as zero)
and, as a smoother alternative, an exponentially weighted mean over the same
weeks. Everything is a grouped aggregate; no series is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.sources.state import State


def demand_forecast(checked: DataFrame, state: State, window: int = 4, decay: float = 0.5) -> DataFrame:
    buys = checked.where(
        F.col("valid")
        & (F.col("proc") == "purchase_product")
        & (F.col("quantity") > 0)
        & F.col("barcode").isNotNull()
        & F.col("long_name").isNotNull()
    ).select("ts", "long_name", "barcode", "quantity")
    places = state["businesses"].groupBy("long_name").agg(F.min("location").alias("location"))
    names = state["products"].groupBy("barcode").agg(F.min("iname").alias("iname"))
    demand = buys.join(places, "long_name").join(names, "barcode")
    last = demand.agg(F.max(F.to_date("ts"))).first()[0]
    if last is None:
        return demand.select(
            "barcode", "iname", "location",
            F.lit(None).cast("bigint").alias("weeks_with_demand"),
            F.lit(None).cast("bigint").alias("last_week_packages"),
            F.lit(None).cast("double").alias("forecast_packages"),
            F.lit(None).cast("double").alias("forecast_smoothed"),
        ).limit(0)
    age_days = F.datediff(F.lit(last), F.to_date("ts"))
    weekly = demand.withColumn("_week", F.floor(age_days / 7).cast("int")).groupBy(
        "barcode", "iname", "location", "_week"
    ).agg(F.sum("quantity").alias("_packages"))
    norm = sum(decay**w for w in range(window))
    recent = F.col("_week") < window
    weight = F.pow(F.lit(decay), F.col("_week"))
    return weekly.groupBy("barcode", "iname", "location").agg(
        F.count(F.lit(1)).alias("weeks_with_demand"),
        F.coalesce(F.sum(F.when(F.col("_week") == 0, F.col("_packages"))), F.lit(0)).cast("bigint").alias(
            "last_week_packages"
        ),
        (F.coalesce(F.sum(F.when(recent, F.col("_packages"))), F.lit(0)) / F.lit(float(window))).alias(
            "forecast_packages"
        ),
        (F.coalesce(F.sum(F.when(recent, F.col("_packages") * weight)), F.lit(0)) / F.lit(norm)).alias(
            "forecast_smoothed"
        ),
    )
