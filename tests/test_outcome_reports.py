"""Reports derived from operator outcomes, checked against the sequential model."""

from __future__ import annotations

import collections
import os

import pytest

from depotline import jobs
from depotline.sources.state import load_state
from tests import sequential_model
from tests.helpers import assert_same_rows, spark_rows


def _valid_calls(folder, proc):
    return {c["call_id"]: c for c in sequential_model.intake(folder) if c["valid"] and c["proc"] == proc}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_revenue_and_balance(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    model, outcomes = sequential_model.run(data, {"purchase_product"})
    calls = _valid_calls(data, "purchase_product")
    want = collections.defaultdict(lambda: [0, 0])
    charged = 0
    for cid, (_, ok, _, amount) in outcomes.items():
        if ok:
            c = calls[cid]
            key = (c["params"]["id"], c["ts"].date().isoformat())
            want[key][0] += 1
            want[key][1] += amount
            charged += amount
    assert_same_rows(spark_rows(jobs.daily_revenue(spark, data)), [k + tuple(v) for k, v in want.items()])
    (row,) = spark_rows(jobs.purchase_balance(spark, data))
    assert row == (charged, charged, charged)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_driver_trips_daily(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    drivers = {(v["id"], v["tag"]): v["driven_by"] for v in sequential_model.read_rows(data, "vans")}
    _, outcomes = sequential_model.run(data, {"drive_van"})
    calls = _valid_calls(data, "drive_van")
    want = collections.defaultdict(lambda: [0, 0])
    for cid, (_, ok, _, used) in outcomes.items():
        c = calls[cid]
        who = drivers.get((c["params"]["id"], c["params"]["tag"]))
        if ok and who is not None:
            want[(who, c["ts"].date().isoformat())][0] += 1
            want[(who, c["ts"].date().isoformat())][1] += used
    assert_same_rows(spark_rows(jobs.driver_trips_daily(spark, data)), [k + tuple(v) for k, v in want.items()])


def test_operations_cycle_runs_stages_in_order(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    model = sequential_model.Model(data)
    calls = [c for c in sequential_model.intake(data) if c["valid"]]
    for stage in ("refuel_van", "load_van", "drive_van", "purchase_product"):
        for c in sorted((c for c in calls if c["proc"] == stage), key=lambda c: (c["ts"], c["call_id"])):
            model.apply(stage, c["params"])
    result = {r["id"]: r for r in jobs.operations_cycle(spark, data).collect()}
    for svc in model.services:
        vans = [v for v in model.vans if v["id"] == svc["id"]]
        assert result[svc["id"]]["revenue"] == sum(v["sales"] for v in vans)


def test_state_roundtrip_keeps_rows(spark, data_root):
    data = os.path.join(data_root, "odd")
    counts = dict(spark_rows(jobs.state_roundtrip(spark, data)))
    state = load_state(spark, data)
    for name, df in state.items():
        assert counts[name] == df.count()
