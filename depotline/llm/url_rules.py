"""Allow and block rules for URLs by host and path, matched in a sorted sweep.

A rule holds for its host, all subdomains, and every path that starts with its
own. A canonical key writes the host's labels in reverse and then the path, so a
rule covers one interval of keys: those that start with its key. A URL is looked
up once for each of its parent hosts that could carry a rule. Rules and URLs are
sorted together, and one pass keeps the rules that are open at each key on a
stack; the top one is the longest.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; empty without `://`."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def _key(labels: Column, path: Column) -> Column:
    """Reversed labels and the path, set apart by characters that end a host, so that none can hold them."""
    return F.concat(F.array_join(F.reverse(labels), "#"), F.lit("?"), path)


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW, spread: int = 32) -> DataFrame:
    """`urls` with `host`, `path`, `rule` (null if none holds) and `verdict`.

    `rules` has host, path and verdict (allow or block). The longest rule by host
    and path together wins, then the one with the longer host; of equal rules, block.
    Null URLs and those without `://` have an empty host and path. Equal URLs are
    judged once, and the URLs of one host are spread over `spread` groups.
    """
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).where("host is not null and path is not null and verdict is not null")
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    added = ["host", "path", "rule", "verdict"]
    kept = F.struct(F.lit(0), *(F.col(f"`{c}`") for c in urls.columns if c not in added))
    parsed = urls.select(kept.alias("row"), url_host(F.col(url)).alias("_host"), url_path(F.col(url)).alias("_path"))
    labels = F.split("_host", r"\.", -1)
    levels = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(deepest, 1))))
    targets = parsed.select("_host", "_path").distinct().withColumn("level", F.explode(levels)).select(
        F.slice(labels, -F.col("level"), F.col("level")).alias("labels"), "_host", "_path", F.lit(None).cast("string").alias("verdict"),
        F.pmod(F.xxhash64("_host", "_path"), F.lit(spread)).cast("int").alias("part"),
    )
    opened = rules.select(F.split("host", r"\.", -1).alias("labels"), F.col("host").alias("_host"), F.col("path").alias("_path"), "verdict", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("part"))
    together = opened.union(targets.select(opened.columns)).select("part", F.array_join("labels", ".").alias("site"), _key(F.col("labels"), F.col("_path")).alias("key"), "_host", "_path", "verdict")
    swept = together.repartition("site", "part").sortWithinPartitions("part", "key", F.col("verdict").isNull()).mapInArrow(_sweep, "host string, path string, rule string, verdict string, length int, own int")
    best = swept.groupBy(F.col("host").alias("_host"), F.col("path").alias("_path")).agg(F.max(F.struct("length", "own", "rule", "verdict")).alias("best"))
    judged = parsed.join(best, ["_host", "_path"], "left")
    own = [F.col("row").getField(c).alias(c) for c in urls.columns if c not in added]
    return judged.select(*own, F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match sorted keys with the innermost open rule; a part's first key closes all rules of the last."""
    part, stack = None, []
    names = ["host", "path", "rule", "verdict", "length", "own"]
    kinds = [pa.string()] * 4 + [pa.int32()] * 2
    for batch in batches:
        out = []
        for number, key, host, path, verdict in zip(*(batch.column(c).to_pylist() for c in ("part", "key", "_host", "_path", "verdict"))):
            if number != part:
                part, stack = number, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if verdict is not None:
                stack.append((key, host + path, verdict, len(host)))
            elif stack:
                _, rule, decision, own = stack[-1]
                out.append((host, path, rule, decision, len(rule), own))
        columns = zip(*out) if out else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
