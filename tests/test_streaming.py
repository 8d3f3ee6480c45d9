"""Streaming intake and hourly counts: equal to the batch results, across restarts."""

from __future__ import annotations

import collections
import datetime
import os

import pyarrow.parquet as pq

from depotline import jobs
from depotline.operators.intake import INTAKE_COLUMNS, call_intake
from depotline.schema import CALLS_SCHEMA
from depotline.sources.state import read_table
from depotline.streaming import intake_stream
from tests import sequential_model
from tests.helpers import assert_same_rows, spark_rows, write_small_network


def _split_log(data: str, folder: str, parts: int) -> list[str]:
    """Copy the log into `parts` files in stored (arrival) order."""
    table = pq.read_table(os.path.join(data, "calls.parquet"))
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"calls-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def test_streaming_intake_survives_restart(spark, data_root, tmp_path):
    data = os.path.join(data_root, "odd")
    src = tmp_path / "src"
    src.mkdir()
    staged = tmp_path / "all"
    staged.mkdir()
    files = _split_log(data, str(staged), 6)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    # First run sees half of the files, the restart sees all of them.
    for f in files[:3]:
        os.link(f, src / os.path.basename(f))
    stream = intake_stream.read_call_stream(spark, str(src), files_per_batch=1)
    intake_stream.start_call_intake(stream, out, ckpt).awaitTermination()
    for f in files[3:]:
        os.link(f, src / os.path.basename(f))
    stream = intake_stream.read_call_stream(spark, str(src), files_per_batch=1)
    intake_stream.start_call_intake(stream, out, ckpt).awaitTermination()
    got = intake_stream.read_intake_output(spark, out)
    want = call_intake(read_table(spark, data, "calls")).select(*INTAKE_COLUMNS)
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_hourly_volume_matches_log(spark, data_root, tmp_path):
    data = os.path.join(data_root, "odd")
    src = tmp_path / "src"
    src.mkdir()
    _split_log(data, str(src), 4)
    stream = intake_stream.read_call_stream(spark, str(src), files_per_batch=1)
    intake_stream.start_hourly_volume(stream, str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out" / "latest"))
    counts = collections.defaultdict(lambda: [0, 0])
    seen = set()
    for row in sequential_model.read_rows(data, "calls"):
        if row["call_id"] in seen:
            continue
        seen.add(row["call_id"])
        hour = row["ts"].replace(minute=0, second=0, microsecond=0)
        late = row["received"] > hour + datetime.timedelta(hours=3)
        counts[(row["proc"], hour.isoformat())][1 if late else 0] += 1
    want = [k + tuple(v) for k, v in counts.items()]
    assert_same_rows(spark_rows(got.select("proc", "hour", "calls", "late_calls")), want)


def test_van_positions_follow_ts_order(spark, data_root, tmp_path):
    from depotline.sources.state import load_state

    data = os.path.join(data_root, "odd")
    src = tmp_path / "src"
    src.mkdir()
    _split_log(data, str(src), 3)
    out = str(tmp_path / "out")
    stream = intake_stream.read_call_stream(spark, str(src), files_per_batch=1)
    intake_stream.start_move_capture(stream, out, str(tmp_path / "ckpt")).awaitTermination()
    state = load_state(spark, data, ("vans", "locations", "delivery_services", "employees"))
    got = intake_stream.current_van_positions(spark, state, out, "1")
    model, _ = sequential_model.run(data, {"drive_van", "refuel_van"})
    want = [(v["id"], v["tag"], v["located_at"], v["fuel"]) for v in model.vans]
    assert_same_rows(spark_rows(got), want)


def test_streaming_intake_of_a_log_in_part_files(spark, tmp_path):
    write_small_network(spark, str(tmp_path))
    got = jobs.call_intake_stream(spark, str(tmp_path)).select("call_id", "proc", "valid", "problem")
    assert_same_rows(spark_rows(got), [(n, "drive_van", True, None) for n in range(3)])


def test_hourly_volume_of_a_log_in_part_files(spark, tmp_path):
    write_small_network(spark, str(tmp_path))
    got = jobs.hourly_call_volume_stream(spark, str(tmp_path)).select("proc", "calls", "late_calls")
    assert spark_rows(got) == [("drive_van", 3, 0)]


def test_van_positions_from_a_log_in_part_files(spark, tmp_path):
    write_small_network(spark, str(tmp_path))
    got = jobs.van_positions_stream(spark, str(tmp_path))
    assert_same_rows(spark_rows(got), [("a", 1, "p", 94), ("b", 1, "base", 100), ("c", 1, "q", 89)])


def test_only_moves_are_kept_in_the_state_of_the_capture(spark, tmp_path):
    at = datetime.datetime(2026, 3, 2, 8)
    drive, sale = ("drive_van", '{"id":"a","tag":1,"destination":"p"}'), ("remove_product", '{"barcode":"b"}')
    log = [(n, at, at, *call) for n, call in enumerate([drive, sale, sale, drive])]
    spark.createDataFrame(log + log[:2], CALLS_SCHEMA).write.parquet(str(tmp_path / "calls.parquet"))
    stream = intake_stream.read_call_stream(spark, str(tmp_path))
    query = intake_stream.start_move_capture(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    query.awaitTermination()
    assert [row[0] for row in spark.read.parquet(str(tmp_path / "out" / "calls")).select("call_id").sort("call_id").collect()] == [0, 3]
    assert max(state["numRowsTotal"] for progress in query.recentProgress for state in progress["stateOperators"]) == 2
