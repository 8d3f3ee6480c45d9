"""Van control, stranded vans and full parking, rebuilt call by call with the sequential model."""

from __future__ import annotations

import collections
import os

import pytest

from depotline import jobs
from tests import sequential_model
from tests.helpers import _norm, assert_same_rows, spark_rows


def _ordered(folder, *procs):
    calls = [c for c in sequential_model.intake(folder) if c["valid"] and c["proc"] in procs]
    return sorted(calls, key=lambda c: (c["ts"], c["call_id"]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_van_control_history(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    model = sequential_model.Model(data)
    controllers = {(v["id"], v["tag"]): {None: v["driven_by"]} for v in model.vans}
    for c in _ordered(data, "takeover_van"):
        if model.apply("takeover_van", c["params"])[0] is None:
            controllers[c["params"]["id"], c["params"]["tag"]][c["ts"]] = c["params"]["username"]
    want = []
    for van, changes in controllers.items():
        periods = []
        for ts, who in changes.items():
            if not periods or periods[-1][1] != who:
                periods.append((ts, who))
        ends = [ts for ts, _ in periods[1:]] + [None]
        want += [(*van, who, _norm(ts), _norm(end)) for (ts, who), end in zip(periods, ends)]
    assert_same_rows(spark_rows(jobs.van_control_history(spark, data)), want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stranded_vans_and_full_parking(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    model = sequential_model.Model(data)
    places, homes = model._loc_index(), {s["id"]: s["home_base"] for s in model.services}
    full, stranded, drove = collections.Counter(), [], False
    calls = _ordered(data, "drive_van", "refuel_van")
    for i, c in enumerate(calls):
        reason, _ = model.apply(c["proc"], c["params"])
        drove |= c["proc"] == "drive_van" and reason is None
        if reason == "no_space":
            full[c["params"]["destination"], _norm(c["ts"].replace(minute=0, second=0, microsecond=0))] += 1
        day = c["ts"].date()
        if drove and (i + 1 == len(calls) or calls[i + 1]["ts"].date() > day):
            for v in {(v["id"], v["tag"]): v for v in model.vans}.values():
                home = sequential_model.fuel(places, v["located_at"], homes[v["id"]]) if v["id"] in homes else None
                if home is not None and v["fuel"] < home:
                    stranded.append((day.isoformat(), v["id"], v["tag"], v["located_at"], v["fuel"], home))
            drove = False
    assert_same_rows(spark_rows(jobs.stranded_vans_daily(spark, data)), stranded)
    assert_same_rows(spark_rows(jobs.parking_pressure(spark, data)), [(*k, n) for k, n in full.items()])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parking_needed_without_limits(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    model = sequential_model.Model(data)
    spaces = [(row["label"], row["space"]) for row in model.locations]
    for row in model.locations:
        row["space"] = None
    vans = {(v["id"], v["tag"]): v for v in model.vans}
    most = collections.Counter(v["located_at"] for v in vans.values())
    for c in _ordered(data, "drive_van", "refuel_van"):
        if model.apply(c["proc"], c["params"])[0] is None and c["proc"] == "drive_van":
            place = c["params"]["destination"]
            most[place] = max(most[place], sum(v["located_at"] == place for v in vans.values()))
    want = [(label, space, most[label], max(0, most[label] - space) if space is not None else 0) for label, space in spaces]
    assert_same_rows(spark_rows(jobs.parking_needed(spark, data)), want)
