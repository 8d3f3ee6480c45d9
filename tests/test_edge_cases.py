"""Small made-up tables for cases that the shared tables do not hold."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from depotline.operators.intake import check_calls
from depotline.plans.analytics import nearest_service_base
from depotline.plans.training import training_groups
from depotline.schema import CALLS_SCHEMA
from depotline.sources.state import State


def test_arguments_must_be_one_json_object(spark):
    rest = '"id": "a", "tag": 1, "destination": "x"'
    args = {
        1: "{%s}" % rest, 2: "{%s} trailing" % rest, 3: "{%s}, {%s}" % (rest, rest), 4: '{"id": "b", %s}' % rest,
        5: '{%s}, "w": {}' % rest, 6: "[{%s}]" % rest, 7: " {%s}\n" % rest, 8: "{%s" % rest, 9: "", 10: None,
    }
    at = datetime.datetime(2026, 3, 8, 2, 10)
    calls = spark.createDataFrame([(i, at, at, "drive_van", a) for i, a in args.items()], "call_id long, ts timestamp_ntz, received timestamp_ntz, proc string, args string")
    rows = {r["call_id"]: r for r in check_calls(calls).collect()}
    assert {i for i, r in rows.items() if r["valid"]} == {1, 4, 7}
    assert {r["problem"] for i, r in rows.items() if i not in (1, 4, 7)} == {"bad_json"}
    assert rows[4]["id"] == "a"


def test_arguments_keep_their_json_type(spark):
    tags = {1: "1", 2: "9223372036854775807", 3: "9223372036854775808", 4: "1.0", 5: "true", 6: '"1"', 7: "null", 8: "NaN", 9: f'1, "note": {"9" * 1500}'}
    at = datetime.datetime(2026, 3, 8, 2, 10)
    calls = [(i, at, at, "drive_van", f'{{"id": "a", "destination": "x", "tag": {tag}}}') for i, tag in tags.items()]
    rows = check_calls(spark.createDataFrame(calls, CALLS_SCHEMA)).collect()
    assert {r["call_id"]: r["problem"] or r["tag"] for r in rows} == {
        1: 1, 2: 2**63 - 1, 3: "bad_type", 4: "bad_type", 5: "bad_type", 6: "bad_type", 7: None, 8: "bad_json", 9: 1,
    }


def test_dates_are_real_days(spark):
    days = {1: "2024-02-29", 2: "2023-02-29", 3: "0000-02-29", 4: "9999-12-31", 5: "2024-1-01"}
    at = datetime.datetime(2026, 3, 8, 2, 10)
    names = '"username": "u", "first_name": "f", "last_name": "l", "address": "a"'
    calls = [(i, at, at, "add_owner", f'{{{names}, "birthdate": "{day}"}}') for i, day in days.items()]
    found = check_calls(spark.createDataFrame(calls, CALLS_SCHEMA)).select("call_id", "problem", F.col("birthdate").cast("string")).collect()
    assert {i: problem or day for i, problem, day in found} == days | {2: "bad_type", 5: "bad_type"}


@pytest.mark.parametrize("bases", [[(0, 0)], [(0, 0), (1, 0), (0, 1), (1, 1)], [(-900, 3), (14, 14)]])
def test_nearest_base_is_found_at_any_distance(spark, bases):
    shops = [(14, 14), (100_000, -70_000), (0, 0), (1, 1)]
    places = {p: f"p{i}" for i, p in enumerate(dict.fromkeys(bases + shops))}
    state = State({
        "locations": spark.createDataFrame([(n, x, y, None) for (x, y), n in places.items()], "label string, x_coord long, y_coord long, space long"),
        "delivery_services": spark.createDataFrame([(f"s{i}", places[b]) for i, b in enumerate(bases)], "id string, home_base string"),
        "businesses": spark.createDataFrame([(f"b{i}", places[s]) for i, s in enumerate(shops)], "long_name string, location string"),
    })

    def fuel(a, b):
        return 0 if a == b else 1 + int(((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2) ** 0.5)

    expected = {f"b{i}": min((fuel(s, b), f"s{j}") for j, b in enumerate(bases)) for i, s in enumerate(shops)}
    assert {r["long_name"]: (r["fuel"], r["id"]) for r in nearest_service_base(state).collect()} == expected


def test_training_groups_are_connected(spark):
    chain = [(f"w{i:03}", f"w{i + 1:03}") for i in range(60)]
    edges = [*chain, ("x", "y"), ("y", "x"), ("z", "z"), (None, "n"), ("x", "y")]
    found = training_groups(State({"trains": spark.createDataFrame(edges, "trainer string, trainee string")})).collect()
    expected = {(f"w{i:03}", "w000", 61) for i in range(61)} | {("x", "x", 2), ("y", "x", 2), ("z", "z", 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_hours_do_not_depend_on_the_session_zone(spark):
    at = datetime.datetime(2026, 3, 8, 2, 10)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        hour = spark.createDataFrame([(at,)], "ts timestamp_ntz").select(F.window("ts", "1 hour")["start"]).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hour == datetime.datetime(2026, 3, 8, 2)
