"""Deciding a batch moves calls between tasks only as often as their checks need, on made-up calls."""

from __future__ import annotations

import datetime

from depotline.operators import logistics
from depotline.schema import TABLE_SCHEMAS
from depotline.sources.state import State
from tests.helpers import assert_same_rows, spark_rows

AT = datetime.datetime(2026, 3, 2, 8)


def _batch(spark, rows, columns):
    names = [column.split()[0] for column in columns.split(", ")]
    df = spark.createDataFrame([(n, AT, *row) for n, row in enumerate(rows)], f"call_id bigint, ts timestamp_ntz, {columns}")
    return df.selectExpr("call_id", "ts", "struct(ts, call_id) as ord", *names)


def _state(spark):
    rows = {
        "vans": [("a", 1, 10, 10, 0, None, "p"), ("b", 1, 10, 10, 0, None, "q")],
        "delivery_services": [("a", "a", "p", None), ("b", "b", "p", None)],
        "businesses": [("shop", 3, 0, "p")],
        "products": [("x", "x", 1)],
        "contain": [("a", 1, "x", 4, 2), ("b", 1, "x", 4, 2)],
    }
    return State({name: spark.createDataFrame(table, TABLE_SCHEMAS[name]) for name, table in rows.items()})


def test_only_sales_that_pass_all_other_checks_look_up_the_stock(spark, monkeypatch):
    asked, lookup = [], logistics.lookup

    def watched(df, table, on, values):
        if "_stock" in values:
            asked.append(df)
        return lookup(df, table, on, values)

    monkeypatch.setattr(logistics, "lookup", watched)
    sales = [("shop", "a", 1, "x", 3), ("shop", "a", 1, "x", 3), ("shop", "b", 1, "x", 1), ("shop", "a", 1, "x", 0), (None, "a", 1, "x", 1)]
    result = logistics.purchase_product(_state(spark), _batch(spark, sales, "long_name string, id string, tag bigint, barcode string, quantity bigint"))
    assert_same_rows(spark_rows(result.outcomes), [
        (0, True, None, 6), (1, False, "low_stock", None), (2, False, "not_colocated", None),
        (3, False, "bad_quantity", None), (4, False, "null_argument", None),
    ])
    assert [df.count() for df in asked] == [2]


def test_loads_start_from_the_packages_aboard(spark):
    loads = [("a", 1, "x", 7, 2), ("a", 1, "x", 6, 2), ("b", 1, "x", 1, 2), ("c", 1, "x", 1, 2)]
    result = logistics.load_van(_state(spark), _batch(spark, loads, "id string, tag bigint, barcode string, more_packages bigint, price bigint"))
    assert_same_rows(spark_rows(result.outcomes), [
        (0, False, "over_capacity"), (1, True, None), (2, False, "not_at_base"), (3, False, "unknown_van"),
    ])
