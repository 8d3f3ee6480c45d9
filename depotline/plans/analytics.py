"""Operational views of the state: what can be removed, how full things are, who works where.

All are declarative DataFrame plans: aggregates are computed per key before
they are joined back, so every join is one-to-one or one-to-few.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotline.functions.fuel import fuel_between, fuel_for_labels
from depotline.functions.ranking import dense_rank_desc
from depotline.plans.reports import drivers, owners, workers
from depotline.sources.state import cut_lineage, State, shared_folder


def _zero():
    return F.lit(0).cast("bigint")


def idle_drivers(state: State) -> DataFrame:
    """Drivers who control no van: their driver role may be removed."""
    busy = state["vans"].where(F.col("driven_by").isNotNull()).select(
        F.col("driven_by").alias("username")
    )
    return drivers(state).join(busy, "username", "left_anti")


def removable_products(state: State) -> DataFrame:
    """Catalogue products no van carries, whatever the quantity."""
    carried = state["contain"].select("barcode")
    return state["products"].join(carried, "barcode", "left_anti").select("barcode", "iname")


def removable_vans(state: State) -> DataFrame:
    """Vans with no payload row."""
    loaded = state["contain"].select("id", "tag")
    return state["vans"].join(loaded, ["id", "tag"], "left_anti").select(
        "id", "tag", "located_at", "driven_by"
    )


def parking_occupancy(state: State) -> DataFrame:
    """Per location, empty ones included: space, vans parked, free places, occupants."""
    parked = state["vans"].groupBy(F.col("located_at").alias("label")).agg(
        F.count(F.lit(1)).alias("vans")
    )
    businesses = state["businesses"].groupBy(F.col("location").alias("label")).agg(
        F.count(F.lit(1)).alias("businesses")
    )
    bases = state["delivery_services"].groupBy(F.col("home_base").alias("label")).agg(
        F.count(F.lit(1)).alias("bases")
    )
    vans = F.coalesce(F.col("vans"), _zero())
    return (
        state["locations"]
        .join(parked, "label", "left")
        .join(businesses, "label", "left")
        .join(bases, "label", "left")
        .select(
            "label",
            "space",
            vans.alias("vans"),
            (F.col("space") - vans).alias("free"),
            F.coalesce("businesses", _zero()).alias("businesses"),
            F.coalesce("bases", _zero()).alias("bases"),
        )
    )


def payload_utilization(state: State) -> DataFrame:
    """Per van: packages, payload lines, weight, value and the share of capacity used."""
    weights = state["products"].groupBy("barcode").agg(F.min("weight").alias("_w"))
    payload = (
        state["contain"]
        .join(weights, "barcode", "left")
        .groupBy("id", "tag")
        .agg(
            F.sum("quantity").alias("packages"),
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("_w") * F.col("quantity")).alias("weight"),
            F.sum(F.col("price") * F.col("quantity")).alias("value"),
        )
    )
    packages = F.coalesce("packages", _zero())
    return (
        state["vans"]
        .join(payload, ["id", "tag"], "left")
        .select(
            "id",
            "tag",
            "capacity",
            packages.alias("packages"),
            F.coalesce("lines", _zero()).alias("lines"),
            F.coalesce("weight", _zero()).alias("weight"),
            F.coalesce("value", _zero()).alias("value"),
            F.when(F.col("capacity") > 0, packages.cast("double") / F.col("capacity")).alias(
                "utilization"
            ),
        )
    )


def stock_by_barcode(state: State) -> DataFrame:
    """Per barcode and van location: packages, vans carrying it, price range."""
    places = state["vans"].select("id", "tag", "located_at").distinct()
    return (
        state["contain"]
        .join(places, ["id", "tag"])
        .groupBy("barcode", F.col("located_at").alias("location"))
        .agg(
            F.sum("quantity").alias("amount"),
            F.countDistinct("id", "tag").alias("vans"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
    )


def owner_exposure(state: State) -> DataFrame:
    """Per owner: money invested, funding channels, their dates and funded spending."""
    fund = state["fund"]
    channels = fund.groupBy("username").agg(
        F.count(F.lit(1)).alias("channels"),
        F.sum("invested").alias("invested"),
        F.count(F.when(F.col("invested").isNull(), 1)).alias("unknown_amounts"),
        F.min("invested_date").alias("first_date"),
        F.max("invested_date").alias("last_date"),
    )
    spent = state["businesses"].groupBy(F.col("long_name").alias("business")).agg(
        F.sum("spent").alias("_spent")
    )
    debt = fund.join(spent, "business").groupBy("username").agg(F.sum("_spent").alias("debt"))
    return (
        owners(state)
        .select("username")
        .join(channels, "username", "left")
        .join(debt, "username", "left")
        .select(
            "username",
            F.coalesce("channels", _zero()).alias("channels"),
            F.coalesce("invested", _zero()).alias("invested"),
            F.coalesce("unknown_amounts", _zero()).alias("unknown_amounts"),
            "first_date",
            "last_date",
            F.coalesce("debt", _zero()).alias("debt"),
        )
    )


def service_staffing(state: State) -> DataFrame:
    """Per service: manager and whether hired there, workers, vans and distinct drivers."""
    work_for = state["work_for"]
    staff = work_for.groupBy("id").agg(F.countDistinct("username").alias("workers"))
    fleet = state["vans"].groupBy("id").agg(
        F.count(F.lit(1)).alias("vans"), F.countDistinct("driven_by").alias("drivers")
    )
    hired = work_for.select(F.col("username").alias("manager"), "id", F.lit(True).alias("_hired")).distinct()
    return (
        state["delivery_services"]
        .join(hired, ["manager", "id"], "left")
        .join(staff, "id", "left")
        .join(fleet, "id", "left")
        .select(
            "id",
            "manager",
            F.coalesce("_hired", F.lit(False)).alias("manager_hired"),
            F.coalesce("workers", _zero()).alias("workers"),
            F.coalesce("vans", _zero()).alias("vans"),
            F.coalesce("drivers", _zero()).alias("drivers"),
        )
    )


def top_businesses_by_spend(state: State, limit: int = 100) -> DataFrame:
    """The businesses that spent the most, ranked without ties.

    `orderBy().limit()` plans as a per-partition top-k merged on one task, so
    only `limit` rows per partition ever move.
    """
    order = [F.col("spent").desc(), F.col("long_name").asc()]
    top = state["businesses"].orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "long_name",
        "spent",
        "rating",
        "location",
    )


def service_revenue_rank(state: State) -> DataFrame:
    """Services ranked by van sales, with each one's share of all sales.

    Ranks come from a range-partitioned sort of the distinct revenues, not a
    single-partition window; the grand total is one scalar aggregate.
    """
    revenue = state["vans"].groupBy("id").agg(F.sum("sales").alias("_sales"))
    per_service = (
        state["delivery_services"]
        .join(revenue, "id", "left")
        .select("id", F.coalesce("_sales", _zero()).alias("revenue"))
    )
    total = per_service.agg(F.sum("revenue")).first()[0] or 0
    ranked = dense_rank_desc(per_service, "revenue", "rank")
    share = F.col("revenue").cast("double") / F.lit(total) if total else F.lit(None).cast("double")
    return ranked.select("id", "revenue", "rank", share.alias("share"))


def worker_certification_counts(state: State) -> DataFrame:
    """Per certification: how many distinct workers hold it."""
    held = workers(state).select(
        "username", F.explode(F.array_distinct("certifications")).alias("certification")
    )
    return (
        held.where(F.col("certification").isNotNull())
        .groupBy("certification")
        .agg(F.countDistinct("username").alias("workers"))
    )


def fuel_to_home(state: State) -> DataFrame:
    """Per van: fuel needed to get back to its service's home base, and what would be left."""
    bases = state["delivery_services"].groupBy("id").agg(F.min("home_base").alias("home_base"))
    vans = state["vans"].join(bases, "id", "left")
    costed = fuel_for_labels(vans, "located_at", "home_base", state["locations"], "fuel_home")
    return costed.select(
        "id",
        "tag",
        "located_at",
        "home_base",
        "fuel",
        "fuel_home",
        (F.col("fuel") - F.col("fuel_home")).alias("spare"),
    )


def nearest_service_base(state: State) -> DataFrame:
    """For each business, the service whose home base is cheapest to reach.

    A business at the label of a base pays nothing. For the others, only the point counts:
    an exact nearest-neighbour search on a uniform grid goes over each point with
    businesses and each point with bases once, however many share it. Points with bases are
    bucketed into square cells; each round joins the unresolved points with those of their
    own and the eight neighbouring cells. A point is settled once the best fuel found is
    below any fuel that a farther base can cost, so ties on fuel are all seen and go to
    the smallest id. Cells double in size until every point is settled.
    """
    shared_folder(state["locations"].sparkSession)
    points = state["locations"].where(F.col("label").isNotNull()).groupBy("label").agg(
        F.min("x_coord").alias("x"), F.min("y_coord").alias("y")
    ).where("x is not null and y is not null")
    # One candidate per base label: services sharing a base cost the same, so
    # only the smallest id there can win.
    bases = (
        state["delivery_services"]
        .groupBy(F.col("home_base").alias("label"))
        .agg(F.min("id").alias("id"))
        .join(points, "label")
    )
    spots = bases.groupBy("x", "y").agg(F.min("id").alias("id")).transform(cut_lineage)
    stats = spots.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("x").alias("x0"),
        F.max("x").alias("x1"),
        F.min("y").alias("y0"),
        F.max("y").alias("y1"),
    ).first()
    businesses = state["businesses"].select("long_name", F.col("location").alias("label")).join(
        points, "label"
    )
    if not stats or not stats["n"]:
        return businesses.select(
            "long_name", F.lit(None).cast("string").alias("id"), F.lit(None).cast("bigint").alias("fuel")
        ).limit(0)
    area = max(1.0, float(stats["x1"] - stats["x0"] + 1) * float(stats["y1"] - stats["y0"] + 1))
    cell = max(1.0, math.sqrt(area / stats["n"]) * 2.0)

    at_base = businesses.join(bases.select("label", F.struct(F.lit(0).cast("bigint").alias("fuel"), "id").alias("own")), "label", "left")
    pending = at_base.where("own is null").select("x", "y").distinct().transform(cut_lineage)
    around = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    settled = [pending.limit(0).select("x", "y", F.struct(F.lit(0).cast("bigint").alias("fuel"), F.lit("").alias("id")).alias("near"))]
    while not pending.isEmpty():
        def cell_of(col, size=cell):
            return F.floor(F.col(col) / F.lit(size)).cast("bigint")

        based = spots.select("id", F.col("x").alias("bx"), F.col("y").alias("by"), cell_of("x").alias("cx"), cell_of("y").alias("cy"))
        probes = pending.select("*", F.explode(around).alias("o")).select(
            "x", "y", (cell_of("x") + F.col("o.i")).alias("cx"), (cell_of("y") + F.col("o.j")).alias("cy")
        )
        fuel = fuel_between(F.lit(None), F.lit(None), F.col("x"), F.col("y"), F.col("bx"), F.col("by"))
        # A base outside the nine cells is at least one cell away and costs at least
        # 1 + floor(cell), so cheaper ones are final. The rest look twice as far.
        done = (
            probes.join(based, ["cx", "cy"])
            .groupBy("x", "y")
            .agg(F.min(F.struct(fuel.alias("fuel"), "id")).alias("near"))
            .where(F.col("near.fuel") < F.lit(1 + math.floor(cell)))
            .transform(cut_lineage)
        )
        settled.append(done)
        pending = pending.join(done, ["x", "y"], "left_anti").transform(cut_lineage)
        cell *= 2
    found = at_base.join(reduce(DataFrame.unionByName, settled), ["x", "y"], "left").groupBy("long_name").agg(
        F.min(F.coalesce("own", "near")).alias("best")
    )
    return found.select("long_name", "best.id", "best.fuel")

