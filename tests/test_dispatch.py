"""The van that could still serve a refused purchase, against a look at every van."""

from __future__ import annotations

import os
import random

import pytest

from depotline import jobs
from depotline.sources.state import State
from tests import sequential_model
from tests.helpers import assert_same_rows, spark_rows


def _slow(model, calls):
    places, homes = model._loc_index(), {s["id"]: s["home_base"] for s in model.services}
    vans = {(v["id"], v["tag"]): v for v in model.vans}
    business = {b["long_name"]: b["location"] for b in model.businesses}
    parked = [v["located_at"] for v in model.vans]
    for call_id, reason, name, barcode, quantity in calls:
        place, able = business[name], []
        space = places[place]["space"] if place in places else 0
        for row in model.contain:
            van = vans.get((row["id"], row["tag"]))
            if van is None or row["barcode"] != barcode or row["quantity"] < quantity:
                continue
            there = sequential_model.fuel(places, van["located_at"], place)
            back = sequential_model.fuel(places, place, homes.get(row["id"]))
            if van["located_at"] == place:
                able.append((0, row["id"], row["tag"]))
            elif None not in (there, back) and van["fuel"] >= there + back and (space is None or parked.count(place) < space):
                if place in places and len(place) <= 40 and len(row["id"]) <= 40:
                    able.append((there, row["id"], row["tag"]))
        fuel, sid, tag = min(able, default=(None, None, None))
        yield call_id, reason, sid, tag, fuel


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refused_purchases_of_the_log(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    model, refused = sequential_model.Model(data), []
    calls = sorted((c for c in sequential_model.intake(data) if c["valid"]), key=lambda c: (c["ts"], c["call_id"]))
    for stage in ("refuel_van", "load_van", "drive_van", "purchase_product"):
        for c in (c for c in calls if c["proc"] == stage):
            reason, _ = model.apply(stage, c["params"])
            if reason in ("not_colocated", "low_stock"):
                refused.append((c["call_id"], reason, *(c["params"][k] for k in ("long_name", "barcode", "quantity"))))
    assert refused
    assert_same_rows(spark_rows(jobs.unmet_purchase_dispatch(spark, data)), list(_slow(model, refused)))
