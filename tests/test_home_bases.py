"""The cheapest home base of each service, against the cost of every location."""

from __future__ import annotations

import collections
import math
import os
import random

import pytest

from depotline import jobs
from depotline.plans import home_bases
from depotline.schema import TABLE_SCHEMAS
from depotline.sources.state import State
from tests import sequential_model
from tests.helpers import assert_same_rows, spark_rows


def _slow(services, places, drives):
    """Every location compared with every call; `places` maps labels to coordinates."""

    def cost(base, stops):
        trips = ((n, math.dist(places[base], places[s])) for s, n in stops.items() if s != base)
        return sum(n * (1 + math.floor(d)) for n, d in trips)

    for sid, home in services.items():
        stops = collections.Counter(d for s, d in drives if s == sid and d in places and d != home)
        if stops:
            best = min((cost(base, stops), base) for base in places)
            yield sid, home, sum(stops.values()), cost(home, stops) if home in places else None, best[1], best[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bases_of_the_log(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    model = sequential_model.Model(data)
    drives = [(c["params"]["id"], c["params"]["destination"]) for c in sequential_model.intake(data) if c["valid"] and c["proc"] == "drive_van"]
    places = {row["label"]: (row["x_coord"], row["y_coord"]) for row in model.locations}
    want = list(_slow({s["id"]: s["home_base"] for s in model.services}, places, drives))
    assert want
    assert_same_rows(spark_rows(jobs.best_home_base(spark, data)), want)


@pytest.mark.parametrize("width", [0, 3, 40, 900])
def test_ties_shared_points_and_split_stops(spark, width, monkeypatch):
    monkeypatch.setattr(home_bases, "PART_STOPS", 7)
    monkeypatch.setattr(home_bases, "BLOCK_CELLS", 5)
    made = random.Random(width)
    places = {f"l{i}": (made.randint(-width, width), made.randint(-width, width)) for i in range(150)}
    services = {f"s{i}": f"l{i}" for i in range(6)} | {"lost": "nowhere", "idle": "l1"}
    drives = [(f"s{made.randrange(7)}", f"l{min(made.randrange(170), made.randrange(170))}") for _ in range(500)]
    drives += [("lost", "l3"), ("lost", "nowhere"), ("s9", "l3"), ("idle", "l1"), ("s1", None)]
    state = State({
        "locations": spark.createDataFrame([(k, *v, 1) for k, v in places.items()] + [("blank", None, None, 1)], TABLE_SCHEMAS["locations"]),
        "delivery_services": spark.createDataFrame([(k, "s", v, None) for k, v in services.items()], TABLE_SCHEMAS["delivery_services"]),
    })
    calls = spark.createDataFrame([(True, "drive_van", *d) for d in drives] + [(False, "drive_van", "s1", "l9")], "valid boolean, proc string, id string, destination string")
    assert_same_rows(spark_rows(home_bases.best_home_base(calls, state)), list(_slow(services, places, drives)))
    assert home_bases.best_home_base(calls.limit(0), state).count() == 0
