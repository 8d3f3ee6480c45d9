"""Comparison helpers: run reference SQL on DuckDB and compare with Spark results."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from pathlib import Path

import duckdb

from depotline.schema import CALLS_SCHEMA, TABLE_SCHEMAS

TABLES = (
    "users employees locations businesses delivery_services vans products contain "
    "fund work_for trains calls"
).split()


def sql_statements(path: Path) -> dict[str, str]:
    """Split a file of '-- name: x' sections into {name: statement}."""
    out: dict[str, str] = {}
    name = None
    lines: list[str] = []
    for line in path.read_text().splitlines():
        if line.startswith("-- name:"):
            if name:
                out[name] = "\n".join(lines).strip().rstrip(";")
            name, lines = line.split(":", 1)[1].strip(), []
        elif name:
            lines.append(line)
    if name:
        out[name] = "\n".join(lines).strip().rstrip(";")
    return out


class SqlResult:
    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duckdb_rows(folder: str, sql: str) -> SqlResult:
    con = duckdb.connect()
    con.execute("set TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"create view {t} as select * from read_parquet('{p}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return SqlResult(columns, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(result: SqlResult) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in result.rows]


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False):
    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"row {a} != expected {e}"


def write_small_network(spark, folder: str) -> None:
    """Write a made-up network of three services whose vans stand at one base, and a log in which
    each van asks for one drive: two to `p`, which has room for one van, and one to `q`.

    Every table is a folder of part files, as Spark writes it.
    """
    day = datetime.datetime(2026, 3, 2, 8)
    rows = {
        "locations": [("base", 0, 0, None), ("p", 3, 4, 1), ("q", 6, 8, None)],
        "delivery_services": [(s, s, "base", None) for s in "abc"],
        "vans": [(s, 1, 100, 10, 0, None, "base") for s in "abc"],
        "employees": [],
        "calls": [
            (n, day + datetime.timedelta(minutes=n), day + datetime.timedelta(minutes=n), "drive_van", f'{{"id":"{s}","tag":1,"destination":"{to}"}}')
            for n, (s, to) in enumerate([("a", "p"), ("b", "p"), ("c", "q")])
        ],
    }
    for name, table in rows.items():
        schema = CALLS_SCHEMA if name == "calls" else TABLE_SCHEMAS[name]
        spark.createDataFrame(table, schema).repartition(2).write.parquet(os.path.join(folder, f"{name}.parquet"))
