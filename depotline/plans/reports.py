"""The seven standing reports of a delivery network.

Each report is a lazy DataFrame over a `State`. Aggregates are computed before
they meet a one-to-many join (sales before payload, trainees before trainers),
because joining first would multiply the totals. `register_reports` makes them
queryable by SQL under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.sources.state import State


def _zero():
    return F.lit(0).cast("bigint")


def _zero_if_null(*names: str) -> list:
    return [F.coalesce(F.col(n), _zero()).alias(n) for n in names]


def owners(state: State) -> DataFrame:
    """Users flagged as business owners."""
    return state["users"].where(F.col("is_owner"))


def drivers(state: State) -> DataFrame:
    """Employees holding the driver role, with the driver fields flattened."""
    return state["employees"].where(F.col("driver").isNotNull()).select(
        "username",
        F.col("driver.licenseID").alias("licenseID"),
        F.col("driver.successful_trips").alias("successful_trips"),
    )


def workers(state: State) -> DataFrame:
    """Employees holding the worker role."""
    return state["employees"].where(F.col("worker"))


def service_report(state: State) -> DataFrame:
    """Per service: van sales, distinct products aboard, payload cost and weight.

    Sales are totalled per service from `vans` alone; the payload is totalled
    per (service, barcode) and then per service, so no count needs a distinct
    over a fanned-out join and both steps aggregate map-side.
    """
    vans = state["vans"]
    revenue = vans.groupBy("id").agg(F.sum("sales").alias("revenue"))
    van_keys = vans.select("id", "tag").distinct()
    weights = state["products"].groupBy("barcode").agg(F.min("weight").alias("_weight"))
    payload = (
        state["contain"]
        .join(van_keys, ["id", "tag"], "left_semi")
        .join(weights, "barcode", "left")
        .groupBy("id", "barcode")
        .agg(
            F.sum(F.col("price") * F.col("quantity")).alias("_cost"),
            F.sum(F.col("_weight") * F.col("quantity")).alias("_weight"),
        )
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("products_carried"),
            F.sum("_cost").alias("cost_carried"),
            F.sum("_weight").alias("weight_carried"),
        )
    )
    return (
        state["delivery_services"]
        .join(revenue, "id", "left")
        .join(payload, "id", "left")
        .select(
            "id",
            "long_name",
            "home_base",
            "manager",
            *_zero_if_null("revenue", "products_carried", "cost_carried", "weight_carried"),
        )
    )


def owner_report(state: State) -> DataFrame:
    """Per owner: businesses funded, their locations, rating range and their spending.

    `debt` adds each funded business's whole `spent` for every owner funding it;
    the invested amounts are not used.
    """
    pairs = state["fund"].select("username", "business").distinct()
    funded = pairs.groupBy("username").agg(F.count(F.lit(1)).alias("num_businesses"))
    businesses = state["businesses"].select(
        F.col("long_name").alias("business"), "location", "rating", "spent"
    )
    known = (
        pairs.join(businesses, "business")
        .groupBy("username")
        .agg(
            F.countDistinct("location").alias("num_locations"),
            F.max("rating").alias("highs"),
            F.min("rating").alias("lows"),
            F.sum("spent").alias("debt"),
        )
    )
    return (
        owners(state)
        .join(funded, "username", "left")
        .join(known, "username", "left")
        .select(
            "username",
            "first_name",
            "last_name",
            "address",
            *_zero_if_null("num_businesses", "num_locations", "highs", "lows", "debt"),
        )
    )


def employee_report(state: State) -> DataFrame:
    """Per employee: pay, hiring, licence and trips as text, and manager status.

    An employee managing k services appears k times, once per service.
    """
    managed = state["delivery_services"].where(F.col("manager").isNotNull()).select(
        F.col("manager").alias("username"), F.lit(True).alias("_manages")
    )
    return state["employees"].join(managed, "username", "left").select(
        "username",
        "taxID",
        "salary",
        "hired",
        "experience",
        F.coalesce(F.col("driver.licenseID"), F.lit("n/a")).alias("licenseID"),
        F.coalesce(F.col("driver.successful_trips").cast("string"), F.lit("n/a")).alias(
            "successful_trips"
        ),
        F.when(F.col("_manages"), F.lit("yes")).otherwise(F.lit("no")).alias("manager_status"),
    )


def driver_report(state: State) -> DataFrame:
    """Per driver: licence, trips and the number of vans they control."""
    controlled = (
        state["vans"]
        .where(F.col("driven_by").isNotNull())
        .groupBy(F.col("driven_by").alias("username"))
        .agg(F.count(F.lit(1)).alias("num_vans"))
    )
    return drivers(state).join(controlled, "username", "left").select(
        "username", "licenseID", "successful_trips", *_zero_if_null("num_vans")
    )


def location_report(state: State) -> DataFrame:
    """Per location holding vans and per occupant name, with the fan-out kept.

    A location's occupants are its businesses; without one, the distinct names of
    the services based there; without either, a single unnamed row. Every row
    counts and lists each van m times, where m is the number of services based
    there (at least 1) for a business row, or the number of services sharing the
    name for a service row. Vans are listed by numeric tag, then id.
    """
    vans = state["vans"]
    services = state["delivery_services"]
    parked = vans.groupBy(F.col("located_at").alias("label")).agg(
        F.count(F.lit(1)).alias("_vans"),
        F.array_sort(F.collect_list(F.struct("tag", "id"))).alias("_list"),
    )
    base_count = services.groupBy(F.col("home_base").alias("label")).agg(
        F.count(F.lit(1)).alias("_bases")
    )
    business_rows = (
        state["businesses"]
        .select(F.col("location").alias("label"), "long_name")
        .join(base_count, "label", "left")
        .select("label", "long_name", F.greatest(F.coalesce("_bases", _zero()), F.lit(1)).alias("_m"))
    )
    business_labels = business_rows.select("label").distinct()
    service_rows = (
        services.groupBy(F.col("home_base").alias("label"), "long_name")
        .agg(F.count(F.lit(1)).alias("_m"))
        .join(business_labels, "label", "left_anti")
    )
    occupied = business_labels.unionByName(service_rows.select("label")).distinct()
    empty_rows = (
        parked.select("label")
        .join(occupied, "label", "left_anti")
        .select("label", F.lit(1).cast("bigint").alias("_m"))
    )
    occupants = business_rows.unionByName(service_rows).unionByName(empty_rows, allowMissingColumns=True)
    listed = F.array_join(
        F.flatten(
            F.transform(
                "_list",
                lambda v: F.array_repeat(F.concat(v["id"], v["tag"].cast("string")), F.col("_m").cast("int")),
            )
        ),
        ",",
    )
    num_vans = F.col("_vans") * F.col("_m")
    return (
        state["locations"]
        .join(parked, "label")
        .join(occupants, "label")
        .select(
            "label",
            "long_name",
            "x_coord",
            "y_coord",
            "space",
            num_vans.alias("num_vans"),
            listed.alias("van_ids"),
            (F.col("space") - num_vans).alias("remaining_capacity"),
        )
    )


def product_report(state: State) -> DataFrame:
    """Per product name and van location: packages on hand and the price range.

    Products sharing a name merge. Sorted by name, then location.
    """
    names = state["products"].select("barcode", "iname").distinct()
    places = state["vans"].select("id", "tag", "located_at").distinct()
    return (
        state["contain"]
        .join(names, "barcode")
        .join(places, ["id", "tag"])
        .groupBy(F.col("iname").alias("product_name"), F.col("located_at").alias("location"))
        .agg(
            F.sum("quantity").alias("amount_available"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
        .orderBy("product_name", "location")
    )


def worker_training_report(state: State) -> DataFrame:
    """Per worker and trainer: who trains them, how many they train, certifications held.

    Trainee and certification counts are computed per worker before joining the
    trainer edges, so the fan-out over trainers does not inflate them.
    """
    trains = state["trains"]
    people = workers(state).join(
        state["users"].select("username", "first_name", "last_name"), "username"
    )
    trainers = trains.select(F.col("trainee").alias("username"), "trainer").distinct()
    trainee_counts = trains.groupBy(F.col("trainer").alias("username")).agg(
        F.countDistinct("trainee").alias("num_trainees")
    )
    certificates = F.size(
        F.array_distinct(F.filter(F.coalesce("certifications", F.array().cast("array<string>")), lambda c: c.isNotNull()))
    ).cast("bigint")
    return (
        people.join(trainers, "username", "left")
        .join(trainee_counts, "username", "left")
        .select(
            "username",
            "first_name",
            "last_name",
            "trainer",
            *_zero_if_null("num_trainees"),
            certificates.alias("num_certifications"),
        )
    )


REPORTS = {
    "owner_report": owner_report,
    "employee_report": employee_report,
    "driver_report": driver_report,
    "location_report": location_report,
    "product_report": product_report,
    "service_report": service_report,
    "worker_training_report": worker_training_report,
}


def register_reports(state: State) -> None:
    """Register every report as a temporary view named after it."""
    for name, build in REPORTS.items():
        build(state).createOrReplaceTempView(name)
