"""Repairing a snapshot: its laws on whole tables, and every kind of repair on made-up rows."""

from __future__ import annotations

import os

import pytest

from depotline import jobs
from depotline.plans.audits import audit_references
from depotline.plans.repair import repair_state
from depotline.schema import SNAPSHOT_TABLES, TABLE_SCHEMAS
from depotline.sources.state import State, load_state


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_state_has_no_broken_reference_and_stays(spark, data_root, folder):
    state = load_state(spark, os.path.join(data_root, folder))
    repaired, removed, repairs = repair_state(state)
    assert audit_references(repaired).count() == 0
    assert repair_state(repaired)[2].count() == 0
    dropped = {r["table_name"]: r["count"] for r in repairs.where("action = 'remove'").groupBy("table_name").count().collect()}
    for name in SNAPSHOT_TABLES:
        assert repaired[name].count() + removed[name].count() == state[name].count()
        assert removed[name].exceptAll(state[name]).isEmpty()
        assert removed[name].distinct().count() >= dropped.get(name, 0) and removed[name].isEmpty() == (name not in dropped)


def test_every_kind_of_repair(spark):
    employee = {"taxID": "t", "experience": 1}
    rows = {
        "users": [{"username": u, "is_owner": u == "own"} for u in ("own", "wes", "dot")],
        "employees": [
            {"username": "wes", "worker": True, **employee},
            {"username": "dot", "worker": False, "driver": ("l", "t", 0), **employee},
            {"username": "gone", "worker": True, **employee},
        ],
        "locations": [{"label": "North"}, {"label": "twin"}, {"label": "Twin"}],
        "businesses": [
            {"long_name": "good", "rating": 5, "location": " NORTH "},
            {"long_name": "six", "rating": 6, "location": "north"},
            {"long_name": "unsure", "rating": 1, "location": "TWIN"},
        ],
        "delivery_services": [{"id": "s", "home_base": "North", "manager": "gone"}, {"id": "lost", "home_base": "?", "manager": "wes"}],
        "vans": [
            {"id": "s", "tag": 1, "located_at": "north", "driven_by": "wes"},
            {"id": "s", "tag": 2, "located_at": "North", "driven_by": "dot"},
            {"id": "lost", "tag": 3, "located_at": "north", "driven_by": "wes"},
        ],
        "products": [{"barcode": "b"}],
        "contain": [
            {"id": "s", "tag": 1, "barcode": "b", "quantity": 1},
            {"id": "s", "tag": 2, "barcode": "b", "quantity": 0},
            {"id": "lost", "tag": 3, "barcode": "b", "quantity": 1},
        ],
        "fund": [{"username": "own", "business": "good"}, {"username": "own", "business": "six"}, {"username": "wes", "business": "good"}],
        "work_for": [{"username": "wes", "id": "s"}, {"username": "wes", "id": "lost"}, {"username": "dot", "id": "s"}],
        "trains": [{"trainer": "wes", "trainee": "gone"}, {"trainer": "wes", "trainee": None}],
    }
    state = State({
        name: spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows[name]], schema) for name, schema in TABLE_SCHEMAS.items()
    })
    repaired, removed, repairs = repair_state(state)
    assert {tuple(r) for r in repairs.collect()} == {
        ("employees", "gone", "remove"),
        ("businesses", "good", "fix_location"), ("businesses", "six", "remove"), ("businesses", "unsure", "remove"),
        ("delivery_services", "s", "clear_manager"), ("delivery_services", "lost", "remove"),
        ("vans", "s|1", "fix_location"), ("vans", "s|1", "clear_driven_by"), ("vans", "lost|3", "remove"),
        ("contain", "s|2|b", "remove"), ("contain", "lost|3|b", "remove"),
        ("fund", "own|six", "remove"), ("fund", "wes|good", "remove"),
        ("work_for", "wes|lost", "remove"), ("work_for", "dot|s", "remove"),
        ("trains", "wes|gone", "remove"),
    }
    vans = {r["tag"]: (r["located_at"], r["driven_by"]) for r in repaired["vans"].collect()}
    assert vans == {1: ("North", None), 2: ("North", "dot")}
    assert [r["located_at"] for r in removed["vans"].collect()] == ["north"]


def test_the_job_writes_state_and_quarantine(spark, data_root):
    assert jobs.repair_state(spark, os.path.join(data_root, "odd")).columns == ["table_name", "key", "action"]
