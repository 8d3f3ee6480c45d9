"""Vans of several services that want the same place."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from depotline import jobs
from depotline.operators.logistics import drive_van
from depotline.schema import TABLE_SCHEMAS
from depotline.sources import state
from tests.helpers import assert_same_rows, spark_rows, write_small_network


def _remember_folders(monkeypatch) -> list[str]:
    written = []
    make_folder = state.work_folder

    def remembered(session, purpose):
        written.append(make_folder(session, purpose))
        return written[-1]

    monkeypatch.setattr("depotline.operators.logistics.work_folder", remembered, raising=False)
    return written


def test_only_services_with_a_wrong_call_are_decided_again(spark, tmp_path, monkeypatch):
    write_small_network(spark, str(tmp_path))
    written = _remember_folders(monkeypatch)
    outcomes = jobs.drive_van(spark, str(tmp_path)).select("call_id", "accepted", "reason", "fuel_used")
    assert_same_rows(spark_rows(outcomes), [(0, True, None, 6), (1, False, "no_space", None), (2, True, None, 11)])
    (folder,) = written
    passes = spark.read.parquet(os.path.join(folder, "decisions", "rows")).select("pass", "id")
    assert_same_rows(spark_rows(passes), [(0, "a"), (0, "b"), (0, "c"), (1, "b")])


def test_a_busy_place_settles_its_whole_queue_in_one_pass(spark, monkeypatch):
    """A made-up place with room for one van: of each two vans that ask, the first comes and leaves again before the next two."""
    written = _remember_folders(monkeypatch)
    services = "abcdefghij"
    rows = {
        "locations": [("base", 0, 0, None), ("p", 3, 4, 1)],
        "delivery_services": [(s, s, "base", None) for s in services],
        "vans": [(s, 1, 100, 10, 0, None, "base") for s in services],
        "employees": [],
    }
    network = state.State({name: spark.createDataFrame(table, TABLE_SCHEMAS[name]) for name, table in rows.items()})
    asked = []
    for first, second in zip(services[::2], services[1::2]):
        asked += [(first, "p"), (second, "p"), (first, "base")]
    day = datetime.datetime(2026, 3, 2, 8)
    calls = [(n, day + datetime.timedelta(minutes=n), s, 1, to) for n, (s, to) in enumerate(asked)]
    batch = spark.createDataFrame(calls, "call_id bigint, ts timestamp_ntz, id string, tag bigint, destination string")
    outcomes = drive_van(network, batch.withColumn("ord", F.struct("ts", "call_id"))).outcomes
    expected = [(n, n % 3 != 1, "no_space" if n % 3 == 1 else None) for n in range(len(calls))]
    assert_same_rows(spark_rows(outcomes.select("call_id", "accepted", "reason")), expected)
    (folder,) = written
    passes = spark.read.parquet(os.path.join(folder, "decisions", "rows")).select("pass", "id").where("pass > 0").distinct()
    assert_same_rows(spark_rows(passes), [(1, s) for s in services[1::2]])


def test_saved_calls_hold_only_what_their_batches_need(spark, tmp_path):
    write_small_network(spark, str(tmp_path))
    saved = jobs._saved_calls(spark, str(tmp_path), ("drive_van", "refuel_van"))
    assert saved.columns == ["call_id", "ts", "proc", "valid", "id", "tag", "destination", "more_fuel"]
    assert_same_rows(spark_rows(saved.select("call_id", "id", "tag", "destination")), [(0, "a", 1, "p"), (1, "b", 1, "p"), (2, "c", 1, "q")])
