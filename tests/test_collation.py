"""States that compare text without case and accents, against exact ones whose texts were folded beforehand."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from depotline import jobs
from depotline.operators import intake
from depotline.operators.operations import OPERATORS
from depotline.plans.collation import collation_impact
from depotline.plans.reports import REPORTS
from depotline.schema import TABLE_KEYS
from depotline.sources.state import State, collate_text, load_state, materialize, save_state

LOOSE = "UNICODE_CI_AI"
ACCENTED, PLAIN = "áàâäãåçéèêëíìîïñóòôöõúùûüýÿ", "aaaaaaceeeeiiiinooooouuuuyy"


def folded(df):
    """Texts in lower case without accents, licences included."""
    def fold(c):
        return F.translate(F.lower(c), ACCENTED, PLAIN)

    for field in df.schema.fields:
        if field.dataType == StringType():
            df = df.withColumn(field.name, fold(F.col(field.name)))
        elif field.name == "driver":
            df = df.withColumn("driver", F.col("driver").withField("licenseID", fold(F.col("driver.licenseID"))))
    return df


@pytest.fixture(scope="module")
def both_states(spark, data_root):
    folder = os.path.join(data_root, "odd")
    loose = load_state(spark, folder, jobs._ALL_TABLES, collation=LOOSE)
    loose = State({name: materialize(df, spark, name) for name, df in loose.items()})
    plain = State({name: materialize(folded(collate_text(df, "UTF8_BINARY")), spark, name) for name, df in loose.items()})
    return loose, plain, materialize(jobs.checked_calls(spark, folder), spark, "calls")


@pytest.mark.parametrize("op", ["add_driver_role", "add_business", "takeover_van", "load_van", "drive_van", "purchase_product"])
def test_decisions_equal_those_on_folded_text(both_states, op):
    loose, plain, checked = both_states
    batch = intake.operation_batch(checked, op)
    found = {r["call_id"]: r["reason"] for r in OPERATORS[op](loose, collate_text(batch, LOOSE)).outcomes.collect()}
    expected = {r["call_id"]: r["reason"] for r in OPERATORS[op](plain, folded(batch)).outcomes.collect()}
    assert found == expected


def test_reports_run_on_a_loose_state(both_states):
    loose, plain, _ = both_states
    for name, report in REPORTS.items():
        assert report(loose).count() == report(plain).count(), name


def test_spellings_are_kept_and_the_first_stands_for_all(spark, tmp_path):
    # Made-up products and requests.
    products = spark.createDataFrame([("ána", "x", 1), ("Ana", "y", 2), ("ana ", "z", 3)], "barcode string, iname string, weight long")
    save_state(State({"products": products, "contain": spark.createDataFrame([], "id string, tag long, barcode string, quantity long, price long")}), str(tmp_path))
    exact = load_state(spark, str(tmp_path), ["products", "contain"])
    loose = load_state(spark, str(tmp_path), ["products", "contain"], collation=LOOSE)
    assert {r["barcode"] for r in exact["products"].collect()} == {"ána", "Ana", "ana "}
    assert {r["barcode"] for r in loose["products"].collect()} == {"Ana", "ana "}
    batch = spark.sql("select 1L as call_id, timestamp_ntz'2026-03-02 10:00:00' as ts, 'ANA' as barcode").withColumn("ord", F.struct("ts", "call_id"))
    changed = collation_impact(exact, loose, [("remove_product", batch)], LOOSE).collect()
    assert [tuple(r) for r in changed] == [(1, "remove_product", "unknown_product", None)]
    left = OPERATORS["remove_product"](loose, collate_text(batch, LOOSE)).state["products"].collect()
    assert [r["barcode"] for r in left] == ["ana "]
    assert set(TABLE_KEYS) >= set(exact)
