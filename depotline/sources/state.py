"""Reading, writing and registering the state of a delivery network.

A state is an immutable mapping of table name to DataFrame. Operations never
modify a state in place: they return a new one whose changed tables derive from
the old ones, so a snapshot on disk is never overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from depotline.schema import CALLS_SCHEMA, SNAPSHOT_TABLES, TABLE_KEYS, TABLE_SCHEMAS


class State(Mapping):
    """Table name to DataFrame; `replace` returns a changed copy."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def __iter__(self):
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def replace(self, **tables: DataFrame) -> "State":
        merged = dict(self._tables)
        merged.update(tables)
        return State(merged)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table read with its declared schema."""
    schema = CALLS_SCHEMA if name == "calls" else TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def _collated(kind: DataType, collation: str) -> DataType:
    if isinstance(kind, StringType):
        return StringType(collation)
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _collated(f.dataType, collation), f.nullable) for f in kind.fields])
    return kind


def collate_text(df: DataFrame, collation: str | None) -> DataFrame:
    """`df` whose texts compare by a Spark collation, such as UNICODE_CI_AI (None: exactly).

    The texts stay as they are. Lists of texts, which no operation compares, stay exact.
    """
    if collation is None:
        return df
    return df.select(*[F.col(f"`{f.name}`").cast(_collated(f.dataType, collation)).alias(f.name) for f in df.schema.fields])


def _first_spelling(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """The rows of a collated table whose key is the first, in binary order, of all equal keys."""
    texts = [F.collate(k, "UTF8_BINARY") if isinstance(df.schema[k].dataType, StringType) else F.col(k) for k in key]
    spelt = df.withColumn("_spelling", F.struct(*texts))
    first = spelt.groupBy(*key).agg(F.min("_spelling").alias("_spelling")).select("_spelling").distinct()
    return spelt.join(first, "_spelling", "left_semi").select(*df.columns)


def one_spelling(df: DataFrame, *domains: list[str]) -> DataFrame:
    """Give equal texts one spelling, so that plain Python finds them equal too.

    Each domain lists columns whose texts are compared with each other. Texts that
    compare exactly are left alone.
    """
    for columns in domains:
        kind = df.schema[columns[0]].dataType
        if not isinstance(kind, StringType) or kind == StringType():
            continue
        texts = df.select(F.explode(F.array(*columns)).alias("_text")).where("_text is not null")
        chosen = cut_lineage(texts.groupBy("_text").agg(F.min(F.collate("_text", "UTF8_BINARY")).alias("_chosen")))
        for column in columns:
            df = df.join(chosen, F.col(column) == F.col("_text"), "left").withColumn(column, F.col("_chosen")).drop("_text", "_chosen")
    return df


def load_state(
    spark: SparkSession, folder: str, tables: Iterable[str] = SNAPSHOT_TABLES, collation: str | None = None
) -> State:
    """Lazily read the named state tables from a folder of `<name>.parquet`.

    Text compares exactly by default. With a `collation`, every join, group and check
    on the state follows it: UNICODE_CI_AI ignores case and accents. Where keys of several rows
    become equal, the rows with the first spelling in binary order stand for all. Stored text is
    not changed. Calls for such a state go through `collate_text` with the same collation.
    """
    state = {name: collate_text(read_table(spark, folder, name), collation) for name in tables}
    return State({name: _first_spelling(df, TABLE_KEYS[name]) if collation else df for name, df in state.items()})


def save_state(state: State, folder: str, mode: str = "errorifexists") -> None:
    """Write every table of a state under `folder`; by default never over existing data."""
    for name, df in state.items():
        df.write.mode(mode).parquet(table_path(folder, name))


def register_views(state: State, prefix: str = "") -> None:
    """Make every table queryable by SQL under its own name."""
    for name, df in state.items():
        df.createOrReplaceTempView(prefix + name)


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the cluster's shared checkpoint directory.

    Jobs that must cut lineage or persist intermediate tables write there; the
    location comes from `spark.checkpoint.dir` so it is reachable by every
    executor, never from a machine-local temporary folder.
    """
    return f"{shared_folder(spark)}/depotline/{purpose}-{uuid.uuid4().hex}"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared scratch location.

    `spark.checkpoint.dir` when the cluster names one; otherwise a folder under
    the SQL warehouse in local mode, and an error on a cluster. The
    same location becomes the checkpoint directory of `DataFrame.checkpoint`.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = f"{warehouse.rstrip('/')}/_depotline_checkpoints"
        spark.sparkContext.setCheckpointDir(base)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def materialize(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Write a DataFrame to a fresh shared folder and read it back, cutting its lineage.

    Unlike a local checkpoint this survives the loss of the executors that
    computed it.
    """
    folder = work_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Persist `df` as Parquet in a new shared folder and continue from the copy.

    Used between the rounds of iterative operators so plans stay flat and a
    lost executor never forces recomputation from the start.
    """
    return materialize(df, df.sparkSession, "stage")
