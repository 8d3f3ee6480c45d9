"""The location from which a delivery service would reach its requested stops with the least fuel.

Comparing every location with every stop is avoided by a search over map cells. For
each service, a cell's stops-to-cell distances bound the cost of all locations in it
from below, and its first location gives a real cost. Cells whose bound cannot beat
the best cost found are dropped, the others are split into smaller ones, down to
single points, where the bound is the exact cost.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.functions.fuel import fuel_between, with_coordinates
from depotline.sources.state import State, cut_lineage

SPLIT = 4  # a cell is split into SPLIT x SPLIT smaller ones
PART_STOPS = 1_000  # stops of one service that are compared in one task at a time
BLOCK_CELLS = 1_000  # cells that they are compared with there


def _requested_stops(checked: DataFrame, state: State, points: DataFrame) -> DataFrame:
    """`id`, `home_base`, and `stop`, `sx`, `sy`, `calls` per place away from home that the service was asked to drive to."""
    services = state["delivery_services"].where("id is not null").groupBy("id").agg(F.min("home_base").alias("home_base"))
    asked = checked.where(F.col("valid") & (F.col("proc") == "drive_van")).groupBy("id", F.col("destination").alias("stop")).agg(
        F.count(F.lit(1)).alias("calls")
    )
    places = points.select(F.col("label").alias("stop"), F.col("x").alias("sx"), F.col("y").alias("sy"))
    return asked.join(services, "id").where(~F.col("stop").eqNullSafe(F.col("home_base"))).join(places, "stop")


def _compare(cells: pa.Table, stops: pa.Table) -> pa.Table:
    """Add to every cell what the stops cost at least from anywhere in it (`reach`), the most calls for a stop
    inside it (`saved`), and what they cost from its first location (`cost`)."""
    sx, sy, calls = (stops.column(name).to_numpy() for name in ("sx", "sy", "calls"))
    x_low, x_high, y_low, y_high, x, y = (cells.column(name).to_numpy()[:, None] for name in ("x_low", "x_high", "y_low", "y_high", "x", "y"))
    sums = []
    for first in range(0, len(x), 64):  # few cells at a time, so that the tables of distances stay small
        some = slice(first, first + 64)

        def fuel(dx: np.ndarray, dy: np.ndarray) -> np.ndarray:
            dx, dy = dx.astype(np.float64), dy.astype(np.float64)
            return ((1 + np.floor(np.sqrt(dx * dx + dy * dy)).astype(np.int64)) * calls).sum(axis=1)

        dx = np.maximum(np.maximum(x_low[some] - sx, sx - x_high[some]), 0)
        dy = np.maximum(np.maximum(y_low[some] - sy, sy - y_high[some]), 0)
        saved = np.where((dx == 0) & (dy == 0), calls, 0).max(axis=1)
        sums.append((fuel(dx, dy), saved, fuel(x[some] - sx, y[some] - sy)))
    kept = cells.select(["id", "cx", "cy", "label", "x", "y", "point"])
    for name, parts in zip(("reach", "saved", "cost"), zip(*sums)):
        kept = kept.append_column(name, pa.array(np.concatenate(parts), pa.int64()))
    return kept


def _score_cells(cells: DataFrame, stops: DataFrame) -> DataFrame:
    """Per service and cell: `bound`, no location in it costs less, and `found`, the cost and label of one of them.

    A service's cells and stops are compared block by block, each small enough for one task.
    """
    whole = [F.col(c).cast("bigint").alias(c) for c in ("cx", "cy", "x", "y", "x_low", "x_high", "y_low", "y_high")]
    point = (F.col("x_low") == F.col("x_high")) & (F.col("y_low") == F.col("y_high"))
    cells = cut_lineage(cells.select("id", "parts", "label", point.alias("point"), *whole))
    blocks = cells.groupBy("id").agg(F.ceil(F.count(F.lit(1)) / BLOCK_CELLS).alias("blocks"))
    numbered = cells.join(blocks, "id").withColumn("block", F.pmod(F.xxhash64("cx", "cy"), "blocks"))
    spread = numbered.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts", "blocks")
    copies = stops.join(blocks, "id").select(
        "id", "part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"),
        F.col("sx").cast("bigint"), F.col("sy").cast("bigint"), "calls",
    )
    # Few bytes, much work: a fixed number of partitions keeps small tables from being compared in one task.
    tasks, key = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")), ["id", "part", "block"]
    pairs = spread.repartition(tasks, *key).groupBy(*key).cogroup(copies.repartition(tasks, *key).groupBy(*key))
    compared = pairs.applyInArrow(
        _compare, "id string, cx bigint, cy bigint, label string, x bigint, y bigint, point boolean, reach bigint, saved bigint, cost bigint"
    )
    sums = compared.groupBy("id", "cx", "cy", "label", "x", "y", "point").agg(
        F.sum("reach").alias("reach"), F.max("saved").alias("saved"), F.sum("cost").alias("cost")
    )
    # A base pays nothing for calls to its own label, which can be one stop of the cell at most.
    own = stops.select("id", F.col("stop").alias("label"), F.col("calls").alias("free"))
    sums = sums.join(own, ["id", "label"], "left").withColumn("cost", F.col("cost") - F.coalesce("free", F.lit(0)))
    # Of several locations at one point, the one that is itself asked for most often costs least.
    asked = stops.groupBy("id", F.col("sx").alias("x"), F.col("sy").alias("y")).agg(F.min(F.struct(-F.col("calls"), "stop"))["stop"].alias("own"))
    bound = F.col("reach") - F.col("saved")
    exact = F.struct(bound.alias("cost"), F.coalesce("own", "label").alias("label"))
    found = F.when(F.col("point"), exact).otherwise(F.struct("cost", "label"))
    return sums.join(asked, ["id", "x", "y"], "left").select("id", "cx", "cy", "point", "label", bound.alias("bound"), found.alias("found"))


def best_home_base(checked: DataFrame, state: State) -> DataFrame:
    """Per service with requested stops: what they cost from its home base, and from the best location for a base.

    A stop is the destination of a valid drive call, accepted or not, other than the
    home base. Each call counts. Ties go to the smallest label. `cost` is NULL if the
    home base is no known location. Locations without coordinates take no part.
    """
    points = state["locations"].where("label is not null").groupBy("label").agg(F.min("x_coord").alias("x"), F.min("y_coord").alias("y"))
    points = cut_lineage(points.where("x is not null and y is not null"))
    stops = cut_lineage(_requested_stops(checked, state, points))
    from_home = with_coordinates(stops, "home_base", state["locations"], "_h")
    trip = fuel_between(F.col("home_base"), F.col("stop"), F.col("_h_x"), F.col("_h_y"), F.col("sx"), F.col("sy"))
    services = cut_lineage(from_home.groupBy("id", "home_base").agg(
        F.sum("calls").alias("stops"), F.sum(F.col("calls") * trip).alias("cost"), F.ceil(F.count(F.lit(1)) / PART_STOPS).cast("int").alias("parts")
    ))
    stops = stops.join(services.select("id", "parts"), "id").withColumn("part", F.pmod(F.xxhash64("stop"), "parts").cast("int"))
    stops = cut_lineage(stops.select("id", "part", "stop", "sx", "sy", "calls"))

    x0, x1, y0, y1 = points.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    size = 1
    while x0 is not None and size <= max(x1 - x0, y1 - y0):
        size *= SPLIT
    open_cells = services.select("id", "parts", F.lit(0).cast("bigint").alias("px"), F.lit(0).cast("bigint").alias("py"))
    scored: list[DataFrame] = []
    while True:
        size = max(size // SPLIT, 1)
        cx, cy = (F.floor((F.col(c) - F.lit(low)) / size) for c, low in (("x", x0), ("y", y0)))
        cells = points.groupBy(cx.alias("cx"), cy.alias("cy")).agg(
            F.min("x").alias("x_low"), F.max("x").alias("x_high"), F.min("y").alias("y_low"), F.max("y").alias("y_high"),
            F.min(F.struct("label", "x", "y")).alias("first"),
        )
        cells = cells.select("*", "first.*", F.floor(F.col("cx") / SPLIT).alias("px"), F.floor(F.col("cy") / SPLIT).alias("py")).drop("first")
        scored.append(cut_lineage(_score_cells(open_cells.join(cells, ["px", "py"]), stops)))
        best = reduce(DataFrame.union, (s.select("id", "found") for s in scored)).groupBy("id").agg(F.min("found").alias("best"))
        promising = F.struct(F.col("bound").alias("cost"), "label") < F.col("best")
        open_cells = scored[-1].where("not point").drop("found").join(best, "id").where(promising).join(services.select("id", "parts"), "id")
        open_cells = cut_lineage(open_cells.select("id", "parts", F.col("cx").alias("px"), F.col("cy").alias("py")))
        if open_cells.isEmpty():
            break
    return services.join(best, "id").select(
        "id", "home_base", "stops", "cost", F.col("best.label").alias("best_base"), F.col("best.cost").alias("best_cost")
    )
