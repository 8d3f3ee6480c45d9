"""Exact search for the highest inner products by block-at-a-time pruning.

Vectors are dealt into segments, and each segment is cut into blocks of
neighbouring rows. A block knows the largest and smallest value of every
component. Summed over a query's components, they bound the score of any row in the
block. Each query visits blocks from the highest bound down and scores their rows,
until the next bound is below its k-th score so far. Segment results are merged
with a last ranking per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 32
LOWEST = -np.inf


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def scaled(values: np.ndarray) -> np.ndarray:
    """Components as whole numbers: floor(256 x)."""
    return np.floor(values.astype(np.float64) * 256)


def search_blocks(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's best k rows, best first; missing places score minus infinity."""
    order = np.lexsort((row_ids, np.abs(rows).argmax(1) if rows.shape[1] else row_ids))
    spare = -len(rows) % BLOCK_ROWS
    ids = np.concatenate([row_ids[order], np.full(spare, -1)]).reshape(-1, BLOCK_ROWS)
    real = np.concatenate([np.ones(len(rows), bool), np.zeros(spare, bool)]).reshape(-1, BLOCK_ROWS)
    forward = rows[np.concatenate([order, np.repeat(order[-1:], spare)])].reshape(len(ids), BLOCK_ROWS, rows.shape[1])
    bounds = np.maximum(queries, 0) @ forward.max(1).T + np.minimum(queries, 0) @ forward.min(1).T
    visit = np.argsort(-bounds, 1, kind="stable")
    scores, found = np.full((len(queries), k), LOWEST), np.full((len(queries), k), np.iinfo(np.int64).max)
    going = np.arange(len(queries))
    for step in range(len(ids)):
        going = going[bounds[going, visit[going, step]] >= scores[going, -1]]
        if not len(going):
            break
        for some in np.array_split(going, len(going) // 256 + 1):
            block = visit[some, step]
            products = (forward[block] @ queries[some][:, :, None])[:, :, 0]
            products[~real[block] | (ids[block] == query_ids[some][:, None])] = LOWEST
            better = products.max(1) >= scores[some, -1]
            some, products, block = some[better], products[better], block[better]
            all_scores, all_ids = np.hstack([scores[some], products]), np.hstack([found[some], ids[block]])
            all_ids[all_scores == LOWEST] = np.iinfo(np.int64).max
            best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            scores[some], found[some] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)
    return scores, found


def _packed(vectors: DataFrame, group: str) -> DataFrame:
    """One row per group: its ids and its vectors, end to end."""
    return vectors.groupBy(group).agg(F.sort_array(F.collect_list(F.struct("id", "vector"))).alias("rows")).select(group, F.col("rows.id").alias("ids"), F.col("rows.vector").alias("vectors"))


def _matrix(vectors: list, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors):
        out[row, : len(vector)] = vector
    return scaled(out)


def top_products(
    vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
    segment_rows: int = 8192, query_rows: int = 1024,
) -> DataFrame:
    """Each query's k best other rows by the inner product of floor(256 x): query_id, rank, vec_id, score.

    Ties go to the smaller id. Vectors that are null or hold a component that is null
    or not finite take no part; missing components of shorter ones count as 0. Rows
    with the query's own id are no candidates. Scores must stay below 2^53.
    """
    rows = vectors.where(usable(F.col(vector))).select(F.col(key).alias("id"), F.col(vector).alias("vector"), is_query.alias("is_query"))
    total, asked = rows.agg(F.count("id"), F.count_if("is_query")).first()
    segments, groups = total // segment_rows + 1, asked // query_rows + 1
    deal = F.xxhash64("id")
    parts = _packed(rows.withColumn("segment", F.pmod(deal, F.lit(segments))), "segment")
    queries = _packed(rows.where("is_query").withColumn("query_group", F.pmod(deal, F.lit(groups))), "query_group")
    tasks = queries.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(segments - 1).cast("long"))).alias("segment"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                task = {name: batch.column(name)[i].values for name in batch.schema.names if name != "segment"}
                width = max(int(np.max(np.asarray(task[c].value_lengths()), initial=0)) for c in ("vectors", "queries"))
                full = {c: scaled(np.asarray(task[c].flatten()).reshape(-1, width)) if width and len(task[c].flatten()) == width * len(task[c]) else _matrix(task[c].to_pylist(), width) for c in ("vectors", "queries")}
                query_ids = np.asarray(task["query_ids"])
                scores, found = search_blocks(full["queries"], query_ids, full["vectors"], np.asarray(task["ids"]), k)
                at, place = np.nonzero(scores > LOWEST)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[at]), pa.array(found[at, place]), pa.array(scores[at, place].astype(np.int64))], ["query_id", "vec_id", "score"])

    # The queries are copied for every segment. Together they look small to the planner, but the copies must not pass through the driver.
    found = tasks.hint("merge").join(parts, "segment").mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
