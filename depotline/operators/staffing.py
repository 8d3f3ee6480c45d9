"""Batch operators for hiring, firing, promoting and handing vans to drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotline.operators.batch import (
    BatchResult,
    earlier,
    first_failing,
    first_valid_per_key,
    flag,
    is_true,
    null_argument,
    sum_of_others,
    too_long,
)
from depotline.operators.registry import _accepted, _decided, _outcomes
from depotline.schema import NAME_LIMIT
from depotline.sources.state import State, cut_lineage


def _manages_other(df: DataFrame, services: DataFrame, out: str) -> DataFrame:
    """Add `out`: the call's username manages a service whose id differs from the call's id."""
    spans = services.where(F.col("manager").isNotNull()).groupBy(F.col("manager").alias("_mgr")).agg(
        F.min("id").alias("_mmin"), F.max("id").alias("_mmax")
    )
    joined = df.join(spans, F.col("username") == F.col("_mgr"), "left")
    other = F.col("_mgr").isNotNull() & ((F.col("_mmin") != F.col("id")) | (F.col("_mmax") != F.col("id")))
    return joined.withColumn(out, is_true(other)).drop("_mgr", "_mmin", "_mmax")


def hire_employee(state: State, batch: DataFrame) -> BatchResult:
    """Hire workers into services, refusing repeats and managers of other services."""
    services = state["delivery_services"]
    b = flag(batch, state["employees"].where(F.col("worker")), [("username", "username")], "_worker")
    b = flag(b, services, [("id", "id")], "_known")
    b = flag(b, state["work_for"], [("username", "username"), ("id", "id")], "_hired")
    b = _manages_other(b, services, "_elsewhere")
    nulls = null_argument("username", "id")
    long = too_long({"username": NAME_LIMIT, "id": NAME_LIMIT})
    ok = ~is_true(nulls) & ~is_true(long) & F.col("_worker") & F.col("_known") & ~F.col("_hired") & ~F.col("_elsewhere")
    b = first_valid_per_key(b, ["username", "id"], ok, "_first")
    decided = _decided(
        b,
        first_failing(
            [
                ("null_argument", nulls),
                ("value_too_long", long),
                ("not_worker", ~F.col("_worker")),
                ("unknown_service", ~F.col("_known")),
                ("already_hired", F.col("_hired") | earlier("_first")),
                ("manages_elsewhere", F.col("_elsewhere")),
            ]
        ),
    )
    work_for = state["work_for"].unionByName(_accepted(decided).select("username", "id"))
    return BatchResult(state.replace(work_for=work_for), _outcomes(decided))


def fire_employee(state: State, batch: DataFrame) -> BatchResult:
    """Release workers from services, refusing to fire a service's own manager."""
    b = flag(batch, state["work_for"], [("username", "username"), ("id", "id")], "_hired")
    b = flag(b, state["delivery_services"], [("username", "manager"), ("id", "id")], "_manager")
    nulls = null_argument("username", "id")
    long = too_long({"username": NAME_LIMIT, "id": NAME_LIMIT})
    ok = ~is_true(nulls) & ~is_true(long) & F.col("_hired") & ~F.col("_manager")
    b = first_valid_per_key(b, ["username", "id"], ok, "_first")
    decided = _decided(
        b,
        first_failing(
            [
                ("null_argument", nulls),
                ("value_too_long", long),
                ("not_hired", ~F.col("_hired") | earlier("_first")),
                ("is_manager", F.col("_manager")),
            ]
        ),
    )
    gone = _accepted(decided).select("username", "id")
    work_for = state["work_for"].join(gone, ["username", "id"], "left_anti")
    return BatchResult(state.replace(work_for=work_for), _outcomes(decided))


def manage_service(state: State, batch: DataFrame) -> BatchResult:
    """Promote workers to manager of the one service they work for.

    The checks read only `work_for`, which promotion never changes, so every
    valid call is accepted on its own merits and the last accepted call per
    service names its manager.
    """
    work_for = state["work_for"]
    b = flag(batch, work_for, [("username", "username"), ("id", "id")], "_hired")
    spans = work_for.groupBy(F.col("username").alias("_u")).agg(F.min("id").alias("_wmin"), F.max("id").alias("_wmax"))
    b = b.join(spans, F.col("username") == F.col("_u"), "left")
    elsewhere = is_true(F.col("_u").isNotNull() & ((F.col("_wmin") != F.col("id")) | (F.col("_wmax") != F.col("id"))))
    nulls = null_argument("username", "id")
    long = too_long({"username": NAME_LIMIT, "id": NAME_LIMIT})
    decided = _decided(
        b,
        first_failing(
            [
                ("null_argument", nulls),
                ("value_too_long", long),
                ("not_hired", ~F.col("_hired")),
                ("works_elsewhere", elsewhere),
            ]
        ),
    )
    latest = _accepted(decided).groupBy("id").agg(F.max_by("username", "ord").alias("_new_manager"))
    services = state["delivery_services"]
    updated = (
        services.join(latest, "id", "left")
        .withColumn("manager", F.when(F.col("_new_manager").isNotNull(), F.col("_new_manager")).otherwise(F.col("manager")))
        .select(*services.columns)
    )
    return BatchResult(state.replace(delivery_services=updated), _outcomes(decided))


def takeover_van(state: State, batch: DataFrame) -> BatchResult:
    """Hand vans to drivers, refusing a driver who holds a van of another service.

    A takeover can free the van's former driver to take a van of another
    service, so decisions depend on each other across vans. They are found as
    the fixed point of re-deciding every call against the van assignments
    implied by the previous decisions: in each pass the earliest wrongly
    decided call becomes right and stays right, and a fixed point equals the
    one-at-a-time result. Each pass is a few joins and running sums, with no
    per-van or per-driver collection.
    """
    vans, employees = state["vans"], state["employees"]
    b = flag(batch, employees.where(F.col("driver").isNotNull()), [("username", "username")], "_driver")
    b = flag(b, vans, [("id", "id"), ("tag", "tag")], "_van")
    nulls = null_argument("username", "id", "tag")
    long = too_long({"username": NAME_LIMIT, "id": NAME_LIMIT})
    b = b.withColumn(
        "_static",
        first_failing(
            [
                ("null_argument", nulls),
                ("value_too_long", long),
                ("not_driver", ~F.col("_driver")),
                ("unknown_van", ~F.col("_van")),
            ]
        ),
    ).transform(cut_lineage)
    candidates = b.where(F.col("_static").isNull()).select("call_id", "ord", "username", "id", "tag").transform(cut_lineage)
    holders = vans.where(F.col("driven_by").isNotNull()).groupBy("id", "tag").agg(F.min("driven_by").alias("_holder"))
    snap_total = vans.where(F.col("driven_by").isNotNull()).groupBy(F.col("driven_by").alias("username")).agg(
        F.count(F.lit(1)).alias("_snap_total")
    )
    snap_same = vans.where(F.col("driven_by").isNotNull()).groupBy(F.col("driven_by").alias("username"), "id").agg(
        F.count(F.lit(1)).alias("_snap_same")
    )
    held = F.coalesce("_snap_total", F.lit(0)) - F.coalesce("_snap_same", F.lit(0))
    # First guess: every candidate judged against the snapshot alone.
    decision = (
        candidates.join(snap_total, "username", "left")
        .join(snap_same, ["username", "id"], "left")
        .select("call_id", "ord", "username", "id", "tag", held.alias("_held"), (held > 0).alias("_elsewhere"))
        .transform(cut_lineage)
    )
    while True:
        per_van = Window.partitionBy("id", "tag").orderBy("ord").rowsBetween(-1, -1)
        taking = decision.where(~F.col("_elsewhere")).withColumn("_last", F.max_by("username", "ord").over(per_van))
        moves = taking.join(holders, ["id", "tag"], "left").withColumn("_prev", F.coalesce("_last", "_holder"))
        taken = moves.select("username", "id", "ord", F.lit(1).alias("_kind"), F.lit(1).alias("_d"))
        lost = moves.where("_prev is not null").select(F.col("_prev").alias("username"), "id", "ord", F.lit(1).alias("_kind"), F.lit(-1).alias("_d"))
        # Calls that ask sort before the move of the same call, so each sees only earlier moves.
        asking = decision.withColumn("_kind", F.lit(0)).withColumn("_d", F.lit(0)).withColumn("_was", F.col("_elsewhere"))
        stream = asking.unionByName(taken.union(lost), allowMissingColumns=True)
        decision = (
            sum_of_others(stream, "username", "id", "_d", "_others")
            .where("_kind = 0")
            .withColumn("_elsewhere", F.col("_held") + F.col("_others") > 0)
            .select("call_id", "ord", "username", "id", "tag", "_held", "_elsewhere", "_was")
            .transform(cut_lineage)
        )
        if decision.where("_elsewhere <> _was").isEmpty():
            break
        decision = decision.drop("_was")
    decision = decision.select("call_id", "_elsewhere")
    decided = _decided(
        b.join(decision, "call_id", "left"),
        F.coalesce(F.col("_static"), F.when(is_true(F.col("_elsewhere")), F.lit("drives_elsewhere"))),
    )
    last = _accepted(decided).groupBy("id", "tag").agg(F.max_by("username", "ord").alias("_new_driver"))
    updated = (
        vans.join(last, ["id", "tag"], "left")
        .withColumn("driven_by", F.coalesce(F.col("_new_driver"), F.col("driven_by")))
        .select(*vans.columns)
    )
    return BatchResult(state.replace(vans=updated), _outcomes(decided))
