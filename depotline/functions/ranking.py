"""Distributed ranking without a single-partition window.

A `Window.orderBy` with no partition moves every row to one task. Instead the
rows are range-partitioned by the sort key (`orderBy`), each partition numbers
its own rows, and a small table of per-partition counts (one row per
partition, the only thing collected) turns local numbers into global ones.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotline.sources.state import cut_lineage, shared_folder


def global_row_number(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Add `out`: the 1-based position of each row in `order` (no ties)."""
    shared_folder(df.sparkSession)
    # Materialized once, so the counts and the numbering see the same ranges.
    ordered = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).transform(cut_lineage)
    local = Window.partitionBy("_part").orderBy(*order)
    numbered = ordered.withColumn("_local", F.row_number().over(local))
    counts = sorted(
        (r["_part"], r["n"]) for r in ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets = dict(zip([p for p, _ in counts], [0] + list(accumulate(n for _, n in counts))[:-1]))
    spark = df.sparkSession
    offset_df = spark.createDataFrame([(p, o) for p, o in offsets.items()], "_part int, _offset bigint")
    return (
        numbered.join(F.broadcast(offset_df), "_part")
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def dense_rank_desc(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add `out`: the dense rank of `value`, highest first (equal values share a rank).

    The distinct values are numbered with `global_row_number` and joined back.
    """
    values = df.select(value).distinct()
    ranked = global_row_number(values, [F.col(value).desc_nulls_last()], out)
    return df.join(ranked, value, "left")
