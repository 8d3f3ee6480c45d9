"""Batch operators that register and remove people, roles, products, vans,
businesses, services, locations and funding channels.

Every operator takes the current `State` and a batch of valid calls (see
`intake.operation_batch`) and returns the new state with one outcome per call.
Checks the batch cannot affect are evaluated once with flag joins. The only
checks a batch can affect are "already taken" / "already gone" tests on a
key, so the first statically valid call per key wins; operators that claim
two keys (a username and a tax id, a van and its driver's service, ...) are
decided by conflict rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.operators.batch import (
    BatchResult,
    Claim,
    decide_by_rounds,
    earlier,
    first_failing,
    first_valid_per_key,
    flag,
    is_true,
    lookup,
    min_order_other,
    null_argument,
    too_long,
)
from depotline.schema import ADDRESS_LIMIT, LONG_NAME_LIMIT, NAME_LIMIT
from depotline.sources.state import cut_lineage, State, shared_folder


def _decided(df: DataFrame, reason) -> DataFrame:
    """Attach reason and accepted, and materialize: every table the batch
    changes derives from this one decided set."""
    shared_folder(df.sparkSession)
    return df.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).transform(cut_lineage)


def _outcomes(decided: DataFrame) -> DataFrame:
    return decided.select("call_id", "accepted", "reason")


def _accepted(decided: DataFrame) -> DataFrame:
    return decided.where(F.col("accepted"))


def _earliest_accepted(df: DataFrame, accepted: DataFrame, key: list[str], out: str) -> DataFrame:
    firsts = accepted.groupBy(*key).agg(F.min("ord").alias(out))
    return df.join(firsts, key, "left")


def _set_where(table: DataFrame, keys: DataFrame, on: list[str], column: str, value) -> DataFrame:
    """Set `column` to `value` on the rows of `table` whose key is in `keys`."""
    marked = keys.select(*on).distinct().withColumn("_hit", F.lit(True))
    return (
        table.join(marked, on, "left")
        .withColumn(column, F.when(F.col("_hit"), value).otherwise(F.col(column)))
        .select(*table.columns)
    )


def add_owner(state: State, batch: DataFrame) -> BatchResult:
    """Register new business owners; a username may be used only once."""
    b = flag(batch, state["users"], [("username", "username")], "_in_users")
    b = flag(b, state["employees"], [("username", "username")], "_in_emp")
    nulls = null_argument("username")
    long = too_long({"username": NAME_LIMIT, "first_name": LONG_NAME_LIMIT, "last_name": LONG_NAME_LIMIT,
                     "address": ADDRESS_LIMIT})
    ok = ~is_true(nulls) & ~is_true(long) & ~F.col("_in_users") & ~F.col("_in_emp")
    b = first_valid_per_key(b, ["username"], ok, "_first")
    decided = _decided(
        b,
        first_failing(
            [
                ("null_argument", nulls),
                ("value_too_long", long),
                ("username_taken", F.col("_in_users") | earlier("_first")),
                ("is_employee", F.col("_in_emp")),
            ]
        ),
    )
    new_users = _accepted(decided).select(
        "username", "first_name", "last_name", "address", "birthdate", F.lit(True).alias("is_owner")
    )
    users = state["users"].unionByName(new_users)
    return BatchResult(state.replace(users=users), _outcomes(decided))


def add_employee(state: State, batch: DataFrame) -> BatchResult:
    """Register new employees; usernames and tax ids must both be unused."""
    b = flag(batch, state["users"], [("username", "username")], "_in_users")
    b = flag(b, state["employees"], [("taxID", "taxID")], "_tax_held")
    nulls = null_argument("username", "taxID")
    long = too_long({"username": NAME_LIMIT, "taxID": NAME_LIMIT, "first_name": LONG_NAME_LIMIT,
                     "last_name": LONG_NAME_LIMIT, "address": ADDRESS_LIMIT})
    ok = ~is_true(nulls) & ~is_true(long) & ~F.col("_in_users") & ~F.col("_tax_held")
    accepted = decide_by_rounds(b.where(ok), [Claim(("username",)), Claim(("taxID",))])
    b = _earliest_accepted(b, accepted, ["username"], "_u")
    b = _earliest_accepted(b, accepted, ["taxID"], "_t")
    decided = _decided(
        b,
        first_failing(
            [
                ("null_argument", nulls),
                ("value_too_long", long),
                ("username_taken", F.col("_in_users") | earlier("_u")),
                ("tax_id_taken", F.col("_tax_held") | earlier("_t")),
            ]
        ),
    )
    new = _accepted(decided)
    users = state["users"].unionByName(
        new.select("username", "first_name", "last_name", "address", "birthdate", F.lit(False).alias("is_owner"))
    )
    employees = state["employees"].unionByName(
        new.select(
            "username",
            "taxID",
            "hired",
            F.col("employee_experience").alias("experience"),
            "salary",
            F.lit(False).alias("worker"),
            F.lit(None).cast(state["employees"].schema["driver"].dataType).alias("driver"),
            F.lit(None).cast("array<string>").alias("certifications"),
        )
    )
    return BatchResult(state.replace(users=users, employees=employees), _outcomes(decided))


def _employee_roles(df: DataFrame, employees: DataFrame, username: str = "username") -> DataFrame:
    return lookup(
        df,
        employees,
        [(username, "username")],
        {
            "_emp": F.lit(True),
            "_worker": F.col("worker"),
            "_driver": F.col("driver").isNotNull(),
        },
    ).withColumn("_emp", F.coalesce("_emp", F.lit(False)))


def add_driver_role(state: State, batch: DataFrame) -> BatchResult:
    """Give employees the driver role with a licence no other driver holds."""
    employees = state["employees"]
    b = _employee_roles(batch, employees)
    licences = employees.where(F.col("driver.licenseID").isNotNull()).select(
        F.col("driver.licenseID").alias("licenseID")
    )
    b = flag(b, licences, [("licenseID", "licenseID")], "_lic_held")
    nulls = null_argument("username", "licenseID", "driver_experience")
    long = too_long({"username": NAME_LIMIT, "licenseID": NAME_LIMIT, "license_type": NAME_LIMIT})
    ok = (
        ~is_true(nulls)
        & ~is_true(long)
        & F.col("_emp")
        & ~is_true(F.col("_worker"))
        & ~is_true(F.col("_driver"))
        & ~F.col("_lic_held")
    )
    accepted = decide_by_rounds(b.where(ok), [Claim(("username",)), Claim(("licenseID",))])
    b = _earliest_accepted(b, accepted, ["username"], "_u")
    b = _earliest_accepted(b, accepted, ["licenseID"], "_l")
    decided = _decided(
        b,
        first_failing(
            [
                ("null_argument", nulls),
                ("value_too_long", long),
                ("not_employee", ~F.col("_emp")),
                ("is_worker", F.col("_worker")),
                ("is_driver", F.col("_driver") | earlier("_u")),
                ("license_taken", F.col("_lic_held") | earlier("_l")),
            ]
        ),
    )
    roles = _accepted(decided).select(
        "username",
        F.struct(
            F.col("licenseID").alias("licenseID"),
            F.col("license_type").alias("license_type"),
            F.col("driver_experience").alias("successful_trips"),
        ).alias("_new_driver"),
    )
    updated = (
        employees.join(roles, "username", "left")
        .withColumn("driver", F.coalesce(F.col("_new_driver"), F.col("driver")))
        .select(*employees.columns)
    )
    return BatchResult(state.replace(employees=updated), _outcomes(decided))


def add_worker_role(state: State, batch: DataFrame) -> BatchResult:
    """Give employees the worker role, refusing drivers and existing workers."""
    employees = state["employees"]
    b = _employee_roles(batch, employees)
    nulls = null_argument("username")
    long = too_long({"username": NAME_LIMIT})
    ok = ~is_true(nulls) & ~is_true(long) & F.col("_emp") & ~is_true(F.col("_driver")) & ~is_true(F.col("_worker"))
    b = first_valid_per_key(b, ["username"], ok, "_first")
    decided = _decided(
        b,
        first_failing(
            [
                ("null_argument", nulls),
                ("value_too_long", long),
                ("not_employee", ~F.col("_emp")),
                ("is_driver", F.col("_driver")),
                ("is_worker", F.col("_worker") | earlier("_first")),
            ]
        ),
    )
    updated = _set_where(employees, _accepted(decided), ["username"], "worker", F.lit(True))
    return BatchResult(state.replace(employees=updated), _outcomes(decided))


def add_product(state: State, batch: DataFrame) -> BatchResult:
    """Add products to the catalogue, each under an unused barcode."""
    b = flag(batch, state["products"], [("barcode", "barcode")], "_taken")
    nulls = null_argument("barcode")
    long = too_long({"barcode": NAME_LIMIT, "name": LONG_NAME_LIMIT})
    ok = ~is_true(nulls) & ~is_true(long) & ~F.col("_taken")
    b = first_valid_per_key(b, ["barcode"], ok, "_first")
    decided = _decided(
        b,
        first_failing(
            [
                ("null_argument", nulls),
                ("value_too_long", long),
                ("barcode_taken", F.col("_taken") | earlier("_first")),
            ]
        ),
    )
    products = state["products"].unionByName(
        _accepted(decided).select("barcode", F.col("name").alias("iname"), "weight")
    )
    return BatchResult(state.replace(products=products), _outcomes(decided))


def _driver_services(df: DataFrame, vans: DataFrame, driver: str, service: str, out: str) -> DataFrame:
    """Add `out`: whether `driver` drives some van whose id differs from `service`."""
    spans = vans.where(F.col("driven_by").isNotNull()).groupBy("driven_by").agg(
        F.min("id").alias("_dmin"), F.max("id").alias("_dmax")
    )
    joined = df.join(spans, F.col(driver) == F.col("driven_by"), "left").drop("driven_by")
    elsewhere = F.col("_dmin").isNotNull() & ((F.col("_dmin") != F.col(service)) | (F.col("_dmax") != F.col(service)))
    return joined.withColumn(out, is_true(elsewhere)).drop("_dmin", "_dmax")


def add_van(state: State, batch: DataFrame) -> BatchResult:
    """Add vans, parked at their service's home base, each with a driver who
    serves no other service."""
    vans, services, employees = state["vans"], state["delivery_services"], state["employees"]
    b = batch.withColumnRenamed("driven_by", "_driver_arg")
    b = flag(b, vans, [("id", "id"), ("tag", "tag")], "_exists")
    b = lookup(b, services, [("id", "id")], {"_home": F.col("home_base"), "_svc": F.lit(True)})
    b = lookup(b, employees.where(F.col("driver").isNotNull()), [("_driver_arg", "username")], {"_is_driver": F.lit(True)})
    b = _driver_services(b, vans, "_driver_arg", "id", "_elsewhere")
    nulls = null_argument("id", "tag", "fuel", "capacity", "sales")
    long = too_long({"id": NAME_LIMIT, "_driver_arg": NAME_LIMIT})
    unknown_service = F.col("_svc").isNull()
    no_driver = F.col("_driver_arg").isNull()
    not_driver = F.col("_is_driver").isNull()
    ok = (
        ~is_true(nulls)
        & ~is_true(long)
        & ~F.col("_exists")
        & ~unknown_service
        & ~no_driver
        & ~not_driver
        & ~F.col("_elsewhere")
    )
    pending = b.where(ok).withColumnRenamed("_driver_arg", "driven_by")
    accepted = decide_by_rounds(pending, [Claim(("id", "tag")), Claim(("driven_by",), differ="id")])
    b = _earliest_accepted(b, accepted, ["id", "tag"], "_v")
    b = min_order_other(
        b.withColumnRenamed("_driver_arg", "driven_by"), accepted, "driven_by", "id", "_d"
    ).withColumnRenamed("driven_by", "_driver_arg")
    decided = _decided(
        b,
        first_failing(
            [
                ("null_argument", nulls),
                ("value_too_long", long),
                ("van_exists", F.col("_exists") | earlier("_v")),
                ("unknown_service", unknown_service),
                ("null_driver", no_driver),
                ("not_driver", not_driver),
                ("drives_elsewhere", F.col("_elsewhere") | (F.col("_d").isNotNull() & (F.col("_d") < F.col("ord")))),
            ]
        ),
    )
    new = _accepted(decided).select(
        "id", "tag", "fuel", "capacity", "sales",
        F.col("_driver_arg").alias("driven_by"), F.col("_home").alias("located_at"),
    )
    return BatchResult(state.replace(vans=vans.unionByName(new)), _outcomes(decided))


def add_business(state: State, batch: DataFrame) -> BatchResult:
    """Register businesses at known locations, rated 1 to 5, under unused names."""
    b = flag(batch, state["businesses"], [("long_name", "long_name")], "_taken")
    b = flag(b, state["locations"], [("location", "label")], "_known")
    nulls = null_argument("long_name", "rating", "spent", "location")
    long = too_long({"long_name": NAME_LIMIT, "location": NAME_LIMIT})
    bad_rating = (F.col("rating") < 1) | (F.col("rating") > 5)
    ok = ~is_true(nulls) & ~is_true(long) & ~F.col("_taken") & F.col("_known") & ~is_true(bad_rating)
    b = first_valid_per_key(b, ["long_name"], ok, "_first")
    decided = _decided(
        b,
        first_failing(
            [
                ("null_argument", nulls),
                ("value_too_long", long),
                ("name_taken", F.col("_taken") | earlier("_first")),
                ("unknown_location", ~F.col("_known")),
                ("bad_rating", bad_rating),
            ]
        ),
    )
    businesses = state["businesses"].unionByName(
        _accepted(decided).select("long_name", "rating", "spent", "location")
    )
    return BatchResult(state.replace(businesses=businesses), _outcomes(decided))


def add_service(state: State, batch: DataFrame) -> BatchResult:
    """Create services at known bases, each managed by a worker managing nothing else."""
    services = state["delivery_services"]
    b = flag(batch, services, [("id", "id")], "_taken")
    b = flag(b, state["locations"], [("home_base", "label")], "_known")
    b = flag(b, state["employees"].where(F.col("worker")), [("manager", "username")], "_is_worker")
    b = flag(b, services.where(F.col("manager").isNotNull()), [("manager", "manager")], "_manages")
    nulls = null_argument("id", "home_base")
    long = too_long({"id": NAME_LIMIT, "home_base": NAME_LIMIT, "manager": NAME_LIMIT, "long_name": LONG_NAME_LIMIT})
    not_worker = F.col("manager").isNotNull() & ~F.col("_is_worker")
    ok = ~is_true(nulls) & ~is_true(long) & ~F.col("_taken") & F.col("_known") & ~not_worker & ~F.col("_manages")
    accepted = decide_by_rounds(b.where(ok), [Claim(("id",)), Claim(("manager",))])
    b = _earliest_accepted(b, accepted, ["id"], "_i")
    b = _earliest_accepted(b, accepted.where(F.col("manager").isNotNull()), ["manager"], "_m")
    decided = _decided(
        b,
        first_failing(
            [
                ("null_argument", nulls),
                ("value_too_long", long),
                ("id_taken", F.col("_taken") | earlier("_i")),
                ("unknown_location", ~F.col("_known")),
                ("not_worker", not_worker),
                ("already_manager", F.col("manager").isNotNull() & (F.col("_manages") | earlier("_m"))),
            ]
        ),
    )
    new = services.unionByName(_accepted(decided).select("id", "long_name", "home_base", "manager"))
    return BatchResult(state.replace(delivery_services=new), _outcomes(decided))


def add_location(state: State, batch: DataFrame) -> BatchResult:
    """Add locations, each with an unused label and an unused coordinate pair."""
    locations = state["locations"]
    b = flag(batch, locations, [("label", "label")], "_taken")
    b = flag(b, locations, [("x_coord", "x_coord"), ("y_coord", "y_coord")], "_spot")
    nulls = null_argument("label", "x_coord", "y_coord")
    long = too_long({"label": NAME_LIMIT})
    ok = ~is_true(nulls) & ~is_true(long) & ~F.col("_taken") & ~F.col("_spot")
    accepted = decide_by_rounds(b.where(ok), [Claim(("label",)), Claim(("x_coord", "y_coord"))])
    b = _earliest_accepted(b, accepted, ["label"], "_l")
    b = _earliest_accepted(b, accepted, ["x_coord", "y_coord"], "_c")
    decided = _decided(
        b,
        first_failing(
            [
                ("null_argument", nulls),
                ("value_too_long", long),
                ("label_taken", F.col("_taken") | earlier("_l")),
                ("coords_taken", F.col("_spot") | earlier("_c")),
            ]
        ),
    )
    new = locations.unionByName(_accepted(decided).select("label", "x_coord", "y_coord", "space"))
    return BatchResult(state.replace(locations=new), _outcomes(decided))


def start_funding(state: State, batch: DataFrame) -> BatchResult:
    """Open funding channels from owners to businesses, one per pair."""
    b = flag(batch, state["users"].where(F.col("is_owner")), [("owner", "username")], "_owner")
    b = flag(b, state["businesses"], [("long_name", "long_name")], "_known")
    b = flag(b, state["fund"], [("owner", "username"), ("long_name", "business")], "_funding")
    nulls = null_argument("owner", "long_name")
    long = too_long({"owner": NAME_LIMIT, "long_name": NAME_LIMIT})
    ok = ~is_true(nulls) & ~is_true(long) & F.col("_owner") & F.col("_known") & ~F.col("_funding")
    b = first_valid_per_key(b, ["owner", "long_name"], ok, "_first")
    decided = _decided(
        b,
        first_failing(
            [
                ("null_argument", nulls),
                ("value_too_long", long),
                ("not_owner", ~F.col("_owner")),
                ("unknown_business", ~F.col("_known")),
                ("already_funding", F.col("_funding") | earlier("_first")),
            ]
        ),
    )
    fund = state["fund"].unionByName(
        _accepted(decided).select(
            F.col("owner").alias("username"),
            F.col("amount").alias("invested"),
            F.col("fund_date").alias("invested_date"),
            F.col("long_name").alias("business"),
        )
    )
    return BatchResult(state.replace(fund=fund), _outcomes(decided))


def remove_product(state: State, batch: DataFrame) -> BatchResult:
    """Delete products no van carries; a second removal finds nothing to delete."""
    b = flag(batch, state["products"], [("barcode", "barcode")], "_exists")
    b = flag(b, state["contain"], [("barcode", "barcode")], "_carried")
    nulls = null_argument("barcode")
    long = too_long({"barcode": NAME_LIMIT})
    ok = ~is_true(nulls) & ~is_true(long) & F.col("_exists") & ~F.col("_carried")
    b = first_valid_per_key(b, ["barcode"], ok, "_first")
    decided = _decided(
        b,
        first_failing(
            [
                ("null_argument", nulls),
                ("value_too_long", long),
                ("unknown_product", ~F.col("_exists") | earlier("_first")),
                ("is_carried", F.col("_carried")),
            ]
        ),
    )
    gone = _accepted(decided).select("barcode")
    products = state["products"].join(gone, "barcode", "left_anti")
    return BatchResult(state.replace(products=products), _outcomes(decided))


def remove_van(state: State, batch: DataFrame) -> BatchResult:
    """Delete vans that carry no payload."""
    b = flag(batch, state["vans"], [("id", "id"), ("tag", "tag")], "_exists")
    b = flag(b, state["contain"], [("id", "id"), ("tag", "tag")], "_loaded")
    nulls = null_argument("id", "tag")
    long = too_long({"id": NAME_LIMIT})
    ok = ~is_true(nulls) & ~is_true(long) & F.col("_exists") & ~F.col("_loaded")
    b = first_valid_per_key(b, ["id", "tag"], ok, "_first")
    decided = _decided(
        b,
        first_failing(
            [
                ("null_argument", nulls),
                ("value_too_long", long),
                ("unknown_van", ~F.col("_exists") | earlier("_first")),
                ("has_payload", F.col("_loaded")),
            ]
        ),
    )
    gone = _accepted(decided).select("id", "tag")
    vans = state["vans"].join(gone, ["id", "tag"], "left_anti")
    return BatchResult(state.replace(vans=vans), _outcomes(decided))


def remove_driver_role(state: State, batch: DataFrame) -> BatchResult:
    """Take the driver role from employees who control no van; they stay employees."""
    employees = state["employees"]
    b = flag(batch, employees.where(F.col("driver").isNotNull()), [("username", "username")], "_driver")
    b = flag(b, state["vans"].where(F.col("driven_by").isNotNull()), [("username", "driven_by")], "_controls")
    nulls = null_argument("username")
    long = too_long({"username": NAME_LIMIT})
    ok = ~is_true(nulls) & ~is_true(long) & F.col("_driver") & ~F.col("_controls")
    b = first_valid_per_key(b, ["username"], ok, "_first")
    decided = _decided(
        b,
        first_failing(
            [
                ("null_argument", nulls),
                ("value_too_long", long),
                ("not_driver", ~F.col("_driver") | earlier("_first")),
                ("controls_van", F.col("_controls")),
            ]
        ),
    )
    updated = _set_where(
        employees, _accepted(decided), ["username"], "driver", F.lit(None).cast(employees.schema["driver"].dataType)
    )
    return BatchResult(state.replace(employees=updated), _outcomes(decided))
