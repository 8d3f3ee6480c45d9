"""What changes when texts are compared without case and accents."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.operators.operations import OPERATORS
from depotline.sources.state import State, collate_text, cut_lineage


def collation_impact(exact: State, loose: State, batches: Iterable[tuple[str, DataFrame]], collation: str) -> DataFrame:
    """Calls whose outcome depends on the comparison: call_id, proc, exact_reason, loose_reason (NULL: accepted).

    `exact` and `loose` are the same state, `loose` loaded with `collation`. Every
    (operation, calls) batch is decided on both, each time on the unchanged state.
    """
    found = []
    for op, batch in batches:
        exactly = OPERATORS[op](exact, batch).outcomes.select("call_id", F.col("reason").alias("exact_reason"))
        loosely = OPERATORS[op](loose, collate_text(batch, collation)).outcomes
        loosely = loosely.select("call_id", F.collate("reason", "UTF8_BINARY").alias("loose_reason"))
        both = exactly.join(loosely, "call_id").where(~F.col("exact_reason").eqNullSafe(F.col("loose_reason")))
        found.append(cut_lineage(both.select("call_id", F.lit(op).alias("proc"), "exact_reason", "loose_reason")))
    return reduce(DataFrame.union, found)
