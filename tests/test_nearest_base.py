"""The search for the nearest home base where many businesses and bases share a point."""

from __future__ import annotations

from depotline.plans import analytics
from depotline.schema import TABLE_SCHEMAS
from depotline.sources.state import State, cut_lineage
from tests.helpers import assert_same_rows, spark_rows


def test_shared_points_are_searched_once(spark, monkeypatch):
    # Made up: 20 places at each of two points, a base at each place of the second and at one of the first.
    tables = {
        "locations": [(f"{side}{n}", x, 0, None) for side, x in (("w", 0), ("e", 5)) for n in range(20)],
        "delivery_services": [(f"s{n:02}", "", f"e{n}", None) for n in range(20)] + [("t", "", "w0", None)],
        "businesses": [(f"b{side}{n}", 3, 0, f"{side}{n}") for side in "we" for n in range(20)] + [("lost", 3, 0, "nowhere")],
    }
    written = []

    def counted(df):
        copy = cut_lineage(df)
        written.append(copy.count())
        return copy

    monkeypatch.setattr(analytics, "cut_lineage", counted)
    found = analytics.nearest_service_base(State({k: spark.createDataFrame(v, TABLE_SCHEMAS[k]) for k, v in tables.items()}))
    west = [(f"bw{n}", "t", 1 if n else 0) for n in range(20)]
    assert_same_rows(spark_rows(found), west + [(f"be{n}", f"s{n:02}", 0) for n in range(20)])
    assert max(written) <= 2
