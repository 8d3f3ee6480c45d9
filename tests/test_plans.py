"""Physical plans: no cartesian or nested-loop joins, no row-at-a-time Python,
and scans read only the columns a query uses."""

from __future__ import annotations

import os

import pytest

from depotline import jobs

STATE_QUERIES = [
    "service_report", "owner_report", "employee_report", "driver_report", "location_report",
    "product_report", "worker_training_report", "idle_drivers", "removable_products", "removable_vans",
    "parking_occupancy", "payload_utilization", "stock_by_barcode", "owner_exposure", "service_staffing",
    "top_businesses_by_spend", "worker_certification_counts", "fuel_to_home", "audit_keys",
    "audit_references", "audit_roles", "audit_limits", "late_call_report", "hot_vans",
    "van_call_sessions", "requested_demand_daily", "fuel_required", "approx_purchase_quantiles",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", STATE_QUERIES)
def test_no_cartesian_or_python_rows(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{name} plans a {bad}"


def test_scans_are_pruned(spark, data_root):
    plan = _plan(jobs.driver_report(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<driven_by:string>" in plan
    assert "capacity" not in plan


def test_operation_filter_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.requested_demand_daily(spark, os.path.join(data_root, "sf0.001")))
    assert "EqualTo(proc,purchase_product)" in plan.split("PushedFilters")[1]
