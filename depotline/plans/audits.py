"""Integrity audits: the write-time rules of the operations, checked over whole tables.

Operations keep keys unique, references resolved, roles exclusive and limits
respected, but a bulk-loaded snapshot has no such gate. Each audit returns one
row per finding as (rule, table_name, key, detail) and changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.functions.fuel import fuel_for_labels
from depotline.sources.state import State

FINDING_COLUMNS = ("rule", "table_name", "key", "detail")

# (table, key columns) checked for repeated values; a nested field is written
# with a dot and only its non-NULL values are checked.
UNIQUE_KEYS = (
    ("users", ("username",)),
    ("employees", ("username",)),
    ("employees", ("taxID",)),
    ("employees", ("driver.licenseID",)),
    ("locations", ("label",)),
    ("locations", ("x_coord", "y_coord")),
    ("businesses", ("long_name",)),
    ("delivery_services", ("id",)),
    ("vans", ("id", "tag")),
    ("products", ("barcode",)),
    ("contain", ("id", "tag", "barcode")),
    ("fund", ("username", "business")),
    ("work_for", ("username", "id")),
    ("trains", ("trainer", "trainee")),
)


def _key_text(*cols: Column) -> Column:
    return F.concat_ws("|", *[c.cast("string") for c in cols])


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _finding(df: DataFrame, rule: str, table: str, key: Column, detail: Column) -> DataFrame:
    return df.select(
        F.lit(rule).alias("rule"),
        F.lit(table).alias("table_name"),
        key.alias("key"),
        detail.cast("string").alias("detail"),
    )


def audit_keys(state: State) -> DataFrame:
    """Every key or unique value held by two or more rows."""
    parts = []
    for table, cols in UNIQUE_KEYS:
        names = [c.split(".")[-1] for c in cols]
        keyed = state[table].select(*[F.col(c).alias(n) for c, n in zip(cols, names)])
        if any("." in c for c in cols):
            keyed = keyed.where(reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names]))
        repeated = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        parts.append(
            _finding(
                repeated,
                "duplicate_key",
                table,
                _key_text(*[F.col(n) for n in names]),
                F.concat(F.lit("|".join(cols) + ":"), F.col("_n").cast("string")),
            )
        )
    return _union(parts)


def _dangling(child: DataFrame, cols: list[str], parent: DataFrame, parent_cols: list[str]) -> DataFrame:
    """Rows of `child` whose non-NULL reference is missing from `parent`."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    targets = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, cols)]).distinct()
    return child.where(present).join(targets, cols, "left_anti")


def audit_references(state: State) -> DataFrame:
    """Every non-NULL value naming a row that does not exist."""
    users, employees = state["users"], state["employees"]
    owners = users.where(F.col("is_owner"))
    workers = employees.where(F.col("worker"))
    drivers = employees.where(F.col("driver").isNotNull())
    labels = state["locations"]
    key = {
        "employees": ["username"],
        "businesses": ["long_name"],
        "delivery_services": ["id"],
        "vans": ["id", "tag"],
        "contain": ["id", "tag", "barcode"],
        "fund": ["username", "business"],
        "work_for": ["username", "id"],
        "trains": ["trainer", "trainee"],
    }
    checks = [
        ("employees", ["username"], users, ["username"], "username->users"),
        ("businesses", ["location"], labels, ["label"], "location->locations"),
        ("delivery_services", ["home_base"], labels, ["label"], "home_base->locations"),
        ("delivery_services", ["manager"], workers, ["username"], "manager->workers"),
        ("vans", ["id"], state["delivery_services"], ["id"], "id->delivery_services"),
        ("vans", ["driven_by"], drivers, ["username"], "driven_by->drivers"),
        ("vans", ["located_at"], labels, ["label"], "located_at->locations"),
        ("contain", ["id", "tag"], state["vans"], ["id", "tag"], "id|tag->vans"),
        ("contain", ["barcode"], state["products"], ["barcode"], "barcode->products"),
        ("fund", ["username"], owners, ["username"], "username->owners"),
        ("fund", ["business"], state["businesses"], ["long_name"], "business->businesses"),
        ("work_for", ["username"], workers, ["username"], "username->workers"),
        ("work_for", ["id"], state["delivery_services"], ["id"], "id->delivery_services"),
        ("trains", ["trainer"], workers, ["username"], "trainer->workers"),
        ("trains", ["trainee"], workers, ["username"], "trainee->workers"),
    ]
    parts = []
    for table, cols, parent, parent_cols, detail in checks:
        broken = _dangling(state[table], cols, parent, parent_cols)
        parts.append(
            _finding(broken, "dangling_reference", table, _key_text(*[F.col(c) for c in key[table]]), F.lit(detail))
        )
    return _union(parts)


def audit_roles(state: State) -> DataFrame:
    """Role conflicts: driver and worker at once, managers who are not workers or
    manage several services, drivers whose vans belong to several services."""
    employees = state["employees"]
    services = state["delivery_services"]
    both = employees.where(F.col("driver").isNotNull() & F.col("worker"))
    workers = employees.where(F.col("worker")).select(F.col("username").alias("manager")).distinct()
    not_worker = services.where(F.col("manager").isNotNull()).join(workers, "manager", "left_anti")
    several = (
        services.where(F.col("manager").isNotNull())
        .groupBy("manager")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where("_n >= 2")
    )
    spread = (
        state["vans"]
        .where(F.col("driven_by").isNotNull())
        .groupBy("driven_by")
        .agg(F.countDistinct("id").alias("_n"))
        .where("_n >= 2")
    )
    return _union(
        [
            _finding(both, "driver_and_worker", "employees", F.col("username"), F.lit(None)),
            _finding(not_worker, "manager_not_worker", "delivery_services", F.col("id"), F.col("manager")),
            _finding(several, "manages_several", "delivery_services", F.col("manager"), F.col("_n")),
            _finding(spread, "drives_for_several", "vans", F.col("driven_by"), F.col("_n")),
        ]
    )


def audit_limits(state: State) -> DataFrame:
    """Broken limits: ratings, capacity, stock, parking and fuel to get home."""
    vans = state["vans"]
    bad_rating = state["businesses"].where((F.col("rating") < 1) | (F.col("rating") > 5))
    loads = state["contain"].groupBy("id", "tag").agg(F.sum("quantity").alias("_total"))
    over = vans.join(loads, ["id", "tag"]).where(F.col("_total") > F.col("capacity"))
    bad_quantity = state["contain"].where(F.col("quantity") <= 0)
    parked = vans.groupBy(F.col("located_at").alias("label")).agg(F.count(F.lit(1)).alias("_vans"))
    overfull = (
        state["locations"]
        .join(parked, "label")
        .where(F.col("space").isNotNull() & (F.col("_vans") > F.col("space")))
    )
    bases = state["delivery_services"].groupBy("id").agg(F.min("home_base").alias("_home"))
    homeward = fuel_for_labels(vans.join(bases, "id", "left"), "located_at", "_home", state["locations"], "_needed")
    stranded = homeward.where(F.col("_needed").isNotNull() & (F.col("_needed") > F.col("fuel")))
    van_key = _key_text(F.col("id"), F.col("tag"))
    return _union(
        [
            _finding(bad_rating, "bad_rating", "businesses", F.col("long_name"), F.col("rating")),
            _finding(
                over,
                "over_capacity",
                "vans",
                van_key,
                F.concat(F.col("_total").cast("string"), F.lit("/"), F.col("capacity").cast("string")),
            ),
            _finding(
                bad_quantity,
                "bad_quantity",
                "contain",
                _key_text(F.col("id"), F.col("tag"), F.col("barcode")),
                F.col("quantity"),
            ),
            _finding(
                overfull,
                "overfull_location",
                "locations",
                F.col("label"),
                F.concat(F.col("_vans").cast("string"), F.lit("/"), F.col("space").cast("string")),
            ),
            _finding(
                stranded,
                "cannot_return",
                "vans",
                van_key,
                F.concat(F.col("fuel").cast("string"), F.lit("/"), F.col("_needed").cast("string")),
            ),
        ]
    )
