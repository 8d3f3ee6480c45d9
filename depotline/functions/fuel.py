"""Fuel cost of a trip between two labelled points on the plane.

A trip between two equal labels costs nothing, even when the label is not a
known location. Otherwise it costs one unit plus the whole part of the
Euclidean distance, and is unknown (NULL) when either end is unknown.
Everything is a built-in column expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fuel_between(
    from_label: Column,
    to_label: Column,
    from_x: Column,
    from_y: Column,
    to_x: Column,
    to_y: Column,
) -> Column:
    """Cost from one point to another; coordinates are NULL for unknown labels."""
    dx = (to_x - from_x).cast("double")
    dy = (to_y - from_y).cast("double")
    distance = F.sqrt(dx * dx + dy * dy)
    return (
        F.when(from_label.isNotNull() & (from_label == to_label), F.lit(0).cast("bigint"))
        .when(
            from_x.isNotNull() & to_x.isNotNull(),
            (F.lit(1) + F.floor(distance)).cast("bigint"),
        )
        .otherwise(F.lit(None).cast("bigint"))
    )


def with_coordinates(
    df: DataFrame, label_col: str, locations: DataFrame, prefix: str
) -> DataFrame:
    """Left join a location's coordinates (and space) onto `df` by label.

    Adds `<prefix>_x`, `<prefix>_y` and `<prefix>_space`. Labels are deduplicated
    first so a repeated label can never duplicate rows of `df`.
    """
    coords = (
        locations.where(F.col("label").isNotNull())
        .groupBy("label")
        .agg(
            F.min("x_coord").alias(f"{prefix}_x"),
            F.min("y_coord").alias(f"{prefix}_y"),
            F.min("space").alias(f"{prefix}_space"),
        )
        .withColumnRenamed("label", f"{prefix}_label")
    )
    return df.join(coords, F.col(label_col) == F.col(f"{prefix}_label"), "left").drop(
        f"{prefix}_label"
    )


def fuel_for_labels(
    df: DataFrame, from_col: str, to_col: str, locations: DataFrame, out: str
) -> DataFrame:
    """Add column `out`: the fuel from the label in `from_col` to the one in `to_col`."""
    a, b = f"_{out}_a", f"_{out}_b"
    joined = with_coordinates(with_coordinates(df, from_col, locations, a), to_col, locations, b)
    return joined.withColumn(
        out,
        fuel_between(
            F.col(from_col),
            F.col(to_col),
            F.col(f"{a}_x"),
            F.col(f"{a}_y"),
            F.col(f"{b}_x"),
            F.col(f"{b}_y"),
        ),
    ).drop(*[f"{p}_{s}" for p in (a, b) for s in ("x", "y", "space")])
