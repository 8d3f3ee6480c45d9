"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

These are the entry points a scheduler calls. Every job reads the tables it
needs with their declared schemas and returns the result as a DataFrame;
jobs whose purpose is to change the state also write the new tables (and any
outcome tables) under the session's shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.operators import intake
from depotline.operators.logistics import drive_and_refuel
from depotline.operators.operations import OPERATORS
from depotline.schema import VAN_OPERATIONS
from depotline.plans import (
    analytics, audits, call_log, collation, dispatch, fleet_history, forecast, home_bases, pipeline, repair, reports, training,
)
from depotline.streaming import intake_stream
from depotline.sources.state import State, load_state, materialize, read_table, save_state, work_folder


def _state(spark: SparkSession, data_dir: str, *tables: str) -> State:
    return load_state(spark, data_dir, tables)


def _report(name: str, tables: tuple[str, ...]):
    build = reports.REPORTS[name]

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        state = _state(spark, data_dir, *tables)
        result = build(state)
        result.createOrReplaceTempView(name)
        return result

    job.__name__ = name
    job.__doc__ = build.__doc__
    return job


service_report = _report(
    "service_report", ("delivery_services", "vans", "contain", "products")
)
owner_report = _report("owner_report", ("users", "fund", "businesses"))
employee_report = _report("employee_report", ("employees", "delivery_services"))
driver_report = _report("driver_report", ("employees", "vans"))
location_report = _report(
    "location_report", ("locations", "vans", "businesses", "delivery_services")
)
product_report = _report("product_report", ("contain", "products", "vans"))
worker_training_report = _report(
    "worker_training_report", ("employees", "users", "trains")
)


def _state_job(name: str, build, tables: tuple[str, ...]):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return build(_state(spark, data_dir, *tables))

    job.__name__ = name
    job.__doc__ = build.__doc__
    return job


idle_drivers = _state_job("idle_drivers", analytics.idle_drivers, ("employees", "vans"))
removable_products = _state_job(
    "removable_products", analytics.removable_products, ("products", "contain")
)
removable_vans = _state_job("removable_vans", analytics.removable_vans, ("vans", "contain"))
parking_occupancy = _state_job(
    "parking_occupancy",
    analytics.parking_occupancy,
    ("locations", "vans", "businesses", "delivery_services"),
)
payload_utilization = _state_job(
    "payload_utilization", analytics.payload_utilization, ("vans", "contain", "products")
)
stock_by_barcode = _state_job("stock_by_barcode", analytics.stock_by_barcode, ("contain", "vans"))
owner_exposure = _state_job(
    "owner_exposure", analytics.owner_exposure, ("users", "fund", "businesses")
)
service_staffing = _state_job(
    "service_staffing", analytics.service_staffing, ("delivery_services", "work_for", "vans")
)
top_businesses_by_spend = _state_job(
    "top_businesses_by_spend", analytics.top_businesses_by_spend, ("businesses",)
)
service_revenue_rank = _state_job(
    "service_revenue_rank", analytics.service_revenue_rank, ("delivery_services", "vans")
)
worker_certification_counts = _state_job(
    "worker_certification_counts", analytics.worker_certification_counts, ("employees",)
)
fuel_to_home = _state_job(
    "fuel_to_home", analytics.fuel_to_home, ("vans", "delivery_services", "locations")
)
nearest_service_base = _state_job(
    "nearest_service_base",
    analytics.nearest_service_base,
    ("businesses", "delivery_services", "locations"),
)
training_chains = _state_job("training_chains", training.training_chains, ("trains",))
training_groups = _state_job("training_groups", training.training_groups, ("trains",))

_ALL_TABLES = ("users", "employees", "locations", "businesses", "delivery_services", "vans",
               "products", "contain", "fund", "work_for", "trains")
audit_keys = _state_job("audit_keys", audits.audit_keys, _ALL_TABLES)
audit_references = _state_job("audit_references", audits.audit_references, _ALL_TABLES)
audit_roles = _state_job(
    "audit_roles", audits.audit_roles, ("employees", "delivery_services", "vans")
)
audit_limits = _state_job(
    "audit_limits",
    audits.audit_limits,
    ("businesses", "vans", "contain", "locations", "delivery_services"),
)


def calls_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operation log as delivered, read with its declared schema."""
    return read_table(spark, data_dir, "calls")


def checked_calls(spark: SparkSession, data_dir: str, procs: tuple[str, ...] | None = None) -> DataFrame:
    """Deduplicated calls with intake checks and typed parameters.

    With `procs`, only calls of those operations are read: copies of a call
    share its name, so the filter is safe before deduplication, and it is
    pushed down to the Parquet scan.
    """
    calls = calls_log(spark, data_dir)
    if procs is not None:
        calls = calls.where(F.col("proc").isin(*procs))
    return intake.call_intake(calls)


def _saved_calls(spark: SparkSession, data_dir: str, ops: tuple[str, ...]) -> DataFrame:
    """The checked calls of some operations, saved once for all of their batches."""
    return materialize(intake.batch_columns(checked_calls(spark, data_dir, ops), ops), spark, "checked_calls")


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls delivered more than once, with their number of copies."""
    return call_log.duplicate_deliveries(calls_log(spark, data_dir))


def _log_job(name: str, build, procs: tuple[str, ...] | None = None):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return build(checked_calls(spark, data_dir, procs))

    job.__name__ = name
    job.__doc__ = build.__doc__
    return job


late_call_report = _log_job("late_call_report", call_log.late_call_report)
hot_vans = _log_job("hot_vans", call_log.hot_vans, VAN_OPERATIONS)
hot_vans_approx = _log_job("hot_vans_approx", call_log.hot_vans_approx, VAN_OPERATIONS)
approx_distinct_destinations = _log_job(
    "approx_distinct_destinations", call_log.approx_distinct_destinations, ("drive_van",)
)
approx_purchase_quantiles = _log_job(
    "approx_purchase_quantiles", call_log.approx_purchase_quantiles, ("purchase_product",)
)
approx_daily_active_vans = _log_job("approx_daily_active_vans", call_log.approx_daily_active_vans, VAN_OPERATIONS)
van_call_sessions = _log_job("van_call_sessions", call_log.van_call_sessions, VAN_OPERATIONS)
requested_demand_daily = _log_job(
    "requested_demand_daily", call_log.requested_demand_daily, ("purchase_product",)
)


def fuel_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel cost of every valid drive request from the van's current location."""
    state = _state(spark, data_dir, "vans", "locations")
    return call_log.fuel_required(checked_calls(spark, data_dir, ("drive_van",)), state)


def best_home_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery service: the location from which its requested stops cost the least fuel, and its present base."""
    state = _state(spark, data_dir, "delivery_services", "locations")
    return home_bases.best_home_base(checked_calls(spark, data_dir, ("drive_van",)), state)


def call_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and check the log; write valid calls (typed) and the quarantine.

    Both parts (valid=true and valid=false) go to a fresh folder under the shared checkpoint directory; the
    result is the intake outcome of every distinct call, read back from them.
    """
    folder = work_folder(spark, "call_intake")
    checked_calls(spark, data_dir).write.partitionBy("valid").parquet(folder)
    # Folder names hold text.
    written = spark.read.parquet(folder).withColumn("valid", F.col("valid").cast("boolean"))
    return written.select(*intake.INTAKE_COLUMNS)


# Tables each operation reads besides the log.
_OPERATION_TABLES = {
    "add_owner": ("users", "employees"),
    "add_employee": ("users", "employees"),
    "add_driver_role": ("employees",),
    "add_worker_role": ("employees",),
    "add_product": ("products",),
    "add_van": ("vans", "delivery_services", "employees"),
    "add_business": ("businesses", "locations"),
    "add_service": ("delivery_services", "locations", "employees"),
    "add_location": ("locations",),
    "start_funding": ("fund", "users", "businesses"),
    "hire_employee": ("employees", "delivery_services", "work_for"),
    "fire_employee": ("delivery_services", "work_for"),
    "manage_service": ("delivery_services", "work_for"),
    "takeover_van": ("employees", "vans"),
    "load_van": ("vans", "delivery_services", "products", "contain"),
    "refuel_van": ("vans", "delivery_services"),
    "drive_van": ("vans", "locations", "delivery_services", "employees"),
    "purchase_product": ("businesses", "vans", "contain"),
    "remove_product": ("products", "contain"),
    "remove_van": ("vans", "contain"),
    "remove_driver_role": ("employees", "vans"),
}


def run_operation(spark: SparkSession, data_dir: str, op: str, out_dir: str | None = None):
    """Apply one operation's whole batch of valid calls to the snapshot.

    Writes every table the batch changed, and the outcomes, to `out_dir` (a
    fresh shared folder by default) and returns (outcomes, new_state) read
    back from there.
    """
    state = _state(spark, data_dir, *_OPERATION_TABLES[op])
    checked = _saved_calls(spark, data_dir, (op,))
    batch = intake.operation_batch(checked, op)
    result = OPERATORS[op](state, batch)
    folder = out_dir or work_folder(spark, op)
    changed = {name: df for name, df in result.state.items() if df is not state[name]}
    save_state(State(changed), f"{folder}/state")
    result.outcomes.write.parquet(f"{folder}/outcomes")
    outcomes = spark.read.parquet(f"{folder}/outcomes")
    new_state = state.replace(**{name: read_table(spark, f"{folder}/state", name) for name in changed})
    return outcomes, new_state


def _operation_job(op: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        outcomes, _ = run_operation(spark, data_dir, op)
        return outcomes

    job.__name__ = op
    job.__doc__ = OPERATORS[op].__doc__
    return job


add_owner = _operation_job("add_owner")
add_employee = _operation_job("add_employee")
add_driver_role = _operation_job("add_driver_role")
add_worker_role = _operation_job("add_worker_role")
add_product = _operation_job("add_product")
add_van = _operation_job("add_van")
add_business = _operation_job("add_business")
add_service = _operation_job("add_service")
add_location = _operation_job("add_location")
start_funding = _operation_job("start_funding")
hire_employee = _operation_job("hire_employee")
fire_employee = _operation_job("fire_employee")
manage_service = _operation_job("manage_service")
takeover_van = _operation_job("takeover_van")
load_van = _operation_job("load_van")
refuel_van = _operation_job("refuel_van")
drive_van = _operation_job("drive_van")
purchase_product = _operation_job("purchase_product")
remove_product = _operation_job("remove_product")
remove_van = _operation_job("remove_van")
remove_driver_role = _operation_job("remove_driver_role")


def _decide(spark: SparkSession, data_dir: str, op: str):
    state = _state(spark, data_dir, *_OPERATION_TABLES[op])
    checked = _saved_calls(spark, data_dir, (op,))
    batch = intake.operation_batch(checked, op)
    return state, batch, OPERATORS[op](state, batch)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service and day: purchases accepted on the snapshot and their revenue."""
    _, batch, result = _decide(spark, data_dir, "purchase_product")
    return pipeline.daily_revenue(batch, result)


def driver_trips_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and day: trips accepted on the snapshot and the fuel they used."""
    state, batch, result = _decide(spark, data_dir, "drive_van")
    return pipeline.driver_trips_daily(batch, result, state["vans"])


def purchase_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charged amounts against the rise in van sales and business spending."""
    state, _, result = _decide(spark, data_dir, "purchase_product")
    return pipeline.purchase_balance(state, result)


#: From a new site to its first sale: places and people, then vans and goods, then trips.
OPENING_SEQUENCE = (
    "add_location", "add_employee", "add_worker_role", "add_service", "add_driver_role", "add_van",
    "add_product", "load_van", "add_business", "drive_van", "purchase_product",
)


def apply_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the log's requests for a new site, operation by operation, and save the full state.

    A stopped run resumes when it is started again with the same `out_dir`.
    """
    state = _state(spark, data_dir, *_ALL_TABLES)
    checked = _saved_calls(spark, data_dir, OPENING_SEQUENCE)
    batches = [(op, intake.operation_batch(checked, op)) for op in OPENING_SEQUENCE]
    return pipeline.apply_batches(spark, state, batches, out_dir or work_folder(spark, "apply_batches"))[0]


def collation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls of all operations that are decided differently when text ignores case and accents."""
    loose = load_state(spark, data_dir, _ALL_TABLES, collation="UNICODE_CI_AI")
    loose = State({name: materialize(df, spark, name) for name, df in loose.items()})
    checked = materialize(checked_calls(spark, data_dir), spark, "checked_calls")
    batches = [(op, intake.operation_batch(checked, op)) for op in OPERATORS]
    return collation.collation_impact(_state(spark, data_dir, *_ALL_TABLES), loose, batches, "UNICODE_CI_AI")


#: Tables that the daily logistics read or change.
_CYCLE_TABLES = ("employees", "locations", "businesses", "delivery_services", "vans", "products", "contain")


def operations_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refuel, load, drive and sell in stages, then report every service."""
    state = _state(spark, data_dir, *_CYCLE_TABLES)
    checked = _saved_calls(spark, data_dir, pipeline.DAILY_STAGES)
    return pipeline.operations_cycle(spark, state, checked, work_folder(spark, "operations_cycle"))


def unmet_purchase_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """After the day's logistics: for each purchase refused at the van, the van that could still serve it."""
    state = _state(spark, data_dir, *_CYCLE_TABLES)
    checked = _saved_calls(spark, data_dir, pipeline.DAILY_STAGES)
    batches = {op: intake.operation_batch(checked, op) for op in pipeline.DAILY_STAGES}
    outcomes, final = pipeline.apply_batches(spark, state, list(batches.items()), work_folder(spark, "dispatch"))
    refused = outcomes.where("proc = 'purchase_product' and reason in ('not_colocated', 'low_stock')")
    return dispatch.unmet_purchase_dispatch(final, batches["purchase_product"].join(refused, "call_id"))


def van_control_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who controlled each van and when, from the snapshot and the accepted takeovers."""
    state, batch, result = _decide(spark, data_dir, "takeover_van")
    return fleet_history.van_control_history(state, batch.join(result.outcomes.where("accepted"), "call_id"))


def _decided_moves(spark: SparkSession, data_dir: str, parking_limits: bool = True) -> tuple[State, DataFrame]:
    """The snapshot, and all drive and refuel calls with their outcomes; without `parking_limits`, no place is ever full."""
    state = _state(spark, data_dir, *_OPERATION_TABLES["drive_van"])
    places = state["locations"] if parking_limits else state["locations"].withColumn("space", F.lit(None).cast("int"))
    checked = _saved_calls(spark, data_dir, ("drive_van", "refuel_van"))
    drives, refuels = intake.operation_batch(checked, "drive_van"), intake.operation_batch(checked, "refuel_van")
    outcomes = drive_and_refuel(state.replace(locations=places), drives, refuels).outcomes
    return state, drives.unionByName(refuels, allowMissingColumns=True).join(outcomes, "call_id")


def stranded_vans_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: vans left without the fuel to get home."""
    state, moves = _decided_moves(spark, data_dir)
    return fleet_history.stranded_vans_daily(state, moves.where("accepted"))


def parking_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and hour: drives refused for lack of space."""
    return fleet_history.parking_pressure(_decided_moves(spark, data_dir)[1])


def parking_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: the parking places its traffic would need if no drive were refused for lack of space."""
    state, moves = _decided_moves(spark, data_dir, parking_limits=False)
    return fleet_history.parking_needed(state, moves.where("accepted and destination is not null"))


def repair_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repair that makes the snapshot consistent; writes the repaired state and the removed rows to a new folder."""
    repaired, removed, repairs = repair.repair_state(_state(spark, data_dir, *_ALL_TABLES))
    folder = work_folder(spark, "repair_state")
    save_state(repaired, f"{folder}/state")
    save_state(removed, f"{folder}/quarantine")
    return repairs


def state_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eleven snapshot tables to a new folder and count them back."""
    return pipeline.state_roundtrip(spark, _state(spark, data_dir, *_ALL_TABLES), work_folder(spark, "roundtrip"))


def call_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming intake over the log until it is drained; return its output."""
    folder = work_folder(spark, "call_intake_stream")
    stream = intake_stream.read_call_stream(spark, data_dir, pattern="calls.parquet")
    intake_stream.start_call_intake(stream, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    return intake_stream.read_intake_output(spark, f"{folder}/out")


def hourly_call_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming hourly counter over the log until it is drained; return the counts."""
    folder = work_folder(spark, "hourly_call_volume")
    stream = intake_stream.read_call_stream(spark, data_dir, pattern="calls.parquet")
    intake_stream.start_hourly_volume(stream, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{folder}/out/latest")


def van_positions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture drive and refuel calls from the log stream, then publish van positions and fuel."""
    folder = work_folder(spark, "van_positions")
    stream = intake_stream.read_call_stream(spark, data_dir, pattern="calls.parquet")
    intake_stream.start_move_capture(stream, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    state = _state(spark, data_dir, "vans", "locations", "delivery_services", "employees")
    return intake_stream.current_van_positions(spark, state, f"{folder}/out", "final")


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's requested packages per product and business location."""
    state = _state(spark, data_dir, "businesses", "products")
    return forecast.demand_forecast(checked_calls(spark, data_dir, ("purchase_product",)), state)
