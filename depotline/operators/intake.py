"""Call intake: deduplicate the operation log and check every call's parameters.

The log is delivered at least once, so a call may arrive more than once as an
identical row; intake keeps one copy per `call_id`. Each call's `args` JSON is
parsed once and checked against its operation's signature:

1. `unknown_proc`     - `proc` is not one of the 21 operation names (exact text);
2. `bad_json`         - `args` is NULL or not a JSON object;
3. `missing_argument` - a parameter of the operation is absent;
4. `bad_type`         - a present, non-null value has the wrong JSON type.

JSON null passes intake; each operation judges it. Valid calls also get typed
parameter columns (one per parameter name across all operations), which the
batch operators read.
"""

from __future__ import annotations

import datetime
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from depotline.functions.arrow_values import python_values
from depotline.schema import OPERATIONS, parameter_kinds

INTAKE_COLUMNS = ("call_id", "ts", "received", "proc", "args", "valid", "problem")

_SPARK_TYPES = {"text": StringType(), "int": LongType(), "date": DateType()}
_ARROW_TYPES = {"text": pa.string(), "int": pa.int64(), "date": pa.int32()}
_DATE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})")
_ERA_DAYS = 146_097  # the calendar repeats after 400 years
_EPOCH = datetime.date(1970, 1, 1).toordinal()


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Longer whole numbers than a bigint's 20 characters are no integers here.
_JSON = json.JSONDecoder(parse_constant=_no_number, parse_int=lambda digits: int(digits) if len(digits) <= 20 else float(digits))


def _typed(value, kind: str):
    """A non-null JSON value as its column stores it (dates as days since 1970); ValueError if it has another type."""
    if kind == "int":
        if type(value) is int and -(2**63) <= value < 2**63:
            return value
    elif type(value) is str:
        if kind == "text":
            return value if value.isascii() else value.encode("utf-8", "replace").decode()  # half a surrogate pair is no text
        if found := _DATE.fullmatch(value):
            year, month, day = map(int, found.groups())
            # Python's dates begin with year 1, so the date is looked up in a later era.
            return datetime.date(year % 400 + 400, month, day).toordinal() + (year // 400 - 1) * _ERA_DAYS - _EPOCH
    raise ValueError(f"not of type {kind}")


def _judge(proc: str | None, args: bytes | None) -> tuple[str | None, list]:
    """The first problem of a call, or None and its typed parameters in the order of the operation's signature."""
    signature = OPERATIONS.get(proc)
    if signature is None:
        return "unknown_proc", []
    try:
        given = _JSON.decode(args.decode("utf-8", "replace")) if args is not None else None
    except (ValueError, RecursionError):
        given = None
    if type(given) is not dict:
        return "bad_json", []
    try:
        values = [given[name] for name, _ in signature]
        return None, [None if value is None else _typed(value, kind) for value, (_, kind) in zip(values, signature)]
    except KeyError:
        return "missing_argument", []
    except ValueError:
        return "bad_type", []


def _check_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = parameter_kinds()
    for batch in batches:
        # As bytes, because stored text need not be sound UTF-8.
        procs, texts = (python_values(batch.column(name).cast(pa.binary())) for name in ("proc", "args"))
        problems, typed = [], {name: [] for name in kinds}
        for row, (proc, args) in enumerate(zip(procs, texts)):
            proc = None if proc is None else proc.decode("utf-8", "replace")
            problem, values = _judge(proc, args)
            problems.append(problem)
            for (name, _), value in zip(OPERATIONS[proc] if values else (), values):
                typed[name].append((row, value))
        columns = {name: batch.column(name) for name in INTAKE_COLUMNS[:5]}
        columns["valid"] = pa.array([problem is None for problem in problems], pa.bool_())
        columns["problem"] = pa.array(problems, pa.string())
        for name, kind in kinds.items():
            if not typed[name]:
                columns[name] = pa.nulls(len(procs), pa.date32() if kind == "date" else _ARROW_TYPES[kind])
                continue
            values = [None] * len(procs)
            for row, value in typed[name]:
                values[row] = value
            made = pa.array(values, _ARROW_TYPES[kind])
            columns[name] = made.cast(pa.date32()) if kind == "date" else made
        yield pa.RecordBatch.from_pydict(columns)


def check_calls(calls: DataFrame) -> DataFrame:
    """Add `valid`, `problem` and typed parameter columns; one output row per input row.

    Works row by row, so it runs unchanged on a batch or a stream.
    """
    kept = calls.select(*INTAKE_COLUMNS[:5])
    added = [("valid", BooleanType()), ("problem", StringType()), *((n, _SPARK_TYPES[kind]) for n, kind in parameter_kinds().items())]
    return kept.mapInArrow(_check_batches, StructType([*kept.schema.fields, *(StructField(*field) for field in added)]))


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """One row per call_id. Copies are identical rows, so any copy may be kept.

    Done after the row-wise checks, so that only columns in use are moved. Copies are rare, so
    calls are moved as they come: looking for copies before would sort all of them once more.
    """
    return calls.repartition("call_id").dropDuplicates(["call_id"])


def call_intake(calls: DataFrame) -> DataFrame:
    """Deduplicated and checked calls, with typed parameters for valid ones."""
    return deduplicate_calls(check_calls(calls))


def intake_report(checked: DataFrame) -> DataFrame:
    """The intake outcome columns only."""
    return checked.select(*INTAKE_COLUMNS)


def batch_columns(checked: DataFrame, ops: tuple[str, ...]) -> DataFrame:
    """Only what `operation_batch` needs for these operations.

    Selected before the calls are saved, this keeps the log's text and the parameters
    of other operations out of the deduplication, which moves and sorts every call.
    """
    names = dict.fromkeys(name for op in ops for name, _ in OPERATIONS[op])
    return checked.select("call_id", "ts", "proc", "valid", *names)


def operation_batch(checked: DataFrame, op: str) -> DataFrame:
    """Valid calls of one operation with its typed parameters and the ordering key.

    `ord` is the struct (ts, call_id): batches are decided in that order, and
    structs compare field by field, so `a.ord < b.ord` means "a came first".
    """
    names = [name for name, _ in OPERATIONS[op]]
    return checked.where(F.col("valid") & (F.col("proc") == op)).select(
        "call_id", "ts", F.struct("ts", "call_id").alias("ord"), *names
    )
