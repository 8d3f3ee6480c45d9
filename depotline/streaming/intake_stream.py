"""The call intake and hourly call volume, run continuously on the operation log.

Both read the log as a file stream with its declared schema and keep one copy
of each call_id in checkpointed streaming state, so a call delivered twice is
counted once even when its copies arrive in different micro-batches or on both
sides of a restart. Progress and state live in the checkpoint folder; output
is written per micro-batch so that replaying a batch after a failure replaces
its files instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.operators.intake import INTAKE_COLUMNS, check_calls
from depotline.schema import CALLS_SCHEMA


def read_call_stream(
    spark: SparkSession, folder: str, pattern: str = "calls*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """The operation log under `folder` as a stream, in file arrival order.

    `pattern` names files, or folders of part files as Spark writes them.
    """
    reader = spark.readStream.schema(CALLS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Without the braces, a stream takes a plain name for a folder and fails on a single file.
    return reader.parquet(f"{folder.rstrip('/')}/{{{pattern}}}")


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def start_call_intake(stream: DataFrame, out_folder: str, checkpoint: str):
    """Start the streaming intake; valid calls (with typed parameters) and
    quarantined calls go to separate tables under `out_folder`."""
    checked = check_calls(stream.dropDuplicates(["call_id"]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _write_batch(batch.where(F.col("valid")), f"{out_folder}/valid_calls", batch_id)
        _write_batch(batch.where(~F.col("valid")).select(*INTAKE_COLUMNS), f"{out_folder}/quarantine", batch_id)
        batch.unpersist()

    return (
        checked.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_intake_output(spark: SparkSession, out_folder: str) -> DataFrame:
    """Everything the streaming intake has written so far, as intake outcome rows."""
    valid = spark.read.parquet(f"{out_folder}/valid_calls").select(*INTAKE_COLUMNS)
    quarantined = spark.read.parquet(f"{out_folder}/quarantine").select(*INTAKE_COLUMNS)
    return valid.unionByName(quarantined)


def start_hourly_volume(stream: DataFrame, out_folder: str, checkpoint: str, late_after_hours: int = 3):
    """Start the per (operation, hour) call counter.

    A call counts as late when it arrives more than `late_after_hours` after
    the start of its hour. The running counts are kept in streaming state;
    every micro-batch rewrites the complete (small) table of counts, one row
    per operation name and hour.
    """
    hour = F.window("ts", "1 hour")["start"]  # date_trunc would apply the session's zone
    late = F.col("received") > hour + F.expr(f"INTERVAL {late_after_hours} HOURS")
    counts = (
        stream.dropDuplicates(["call_id"])
        .groupBy(F.col("proc"), hour.alias("hour"))
        .agg(
            F.sum(F.when(late, 0).otherwise(1)).cast("bigint").alias("calls"),
            F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_calls"),
        )
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_folder}/latest")

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


MOVE_OPERATIONS = ("drive_van", "refuel_van")


def start_move_capture(stream: DataFrame, out_folder: str, checkpoint: str):
    """Start capturing valid drive and refuel calls, once each, into `out_folder/calls`.

    Calls may arrive late and in any order; they are kept with their typed
    parameters so the van positions can be decided by `ts` whenever needed.
    """
    # Copies of a call share its name, so other calls need neither a check nor a place in the state.
    moves = stream.where(F.col("proc").isin(*MOVE_OPERATIONS))
    checked = check_calls(moves.dropDuplicates(["call_id"])).where("valid")

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out_folder}/calls", batch_id)

    return (
        checked.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_van_positions(spark: SparkSession, state, out_folder: str, version: str) -> DataFrame:
    """Decide every captured drive and refuel call against the snapshot, in ts order,
    and publish the resulting vans table as a new version under `out_folder/vans`."""
    from depotline.operators import intake
    from depotline.operators.logistics import drive_and_refuel

    captured = spark.read.parquet(f"{out_folder}/calls")
    result = drive_and_refuel(
        state,
        intake.operation_batch(captured, "drive_van"),
        intake.operation_batch(captured, "refuel_van"),
    )
    target = f"{out_folder}/vans/version={version}"
    result.state["vans"].write.parquet(target)
    return spark.read.parquet(target).select("id", "tag", "located_at", "fuel")
