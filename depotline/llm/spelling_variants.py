"""Words that differ by one letter, grouped under their common spelling.

All words form a trie whose edges are a distributed table. States (word,
node, position, edits) walk down it together, one joined level at a time: a
state follows the edge that its word spells, or spends its one edit on another.
States that end on a word are neighbours. An edit in the first half of a word is
in the second half of the reversed word, so words are walked in both directions
and may only edit from their middle on, where few edges are left.

A node is the text spelt so far. Stretches without a branch are one edge, so the number
of levels is that of branches on a path, whatever the length of the words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.sources.state import cut_lineage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: ASCII letters and the range of Latin-1 that holds accented ones.
LETTERS = r"[A-Za-zÀ-ÿ]+"


def count_words(documents: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """`word` and its count `n`, of words with enough letters that occur often enough; only A-Z lose their case."""
    found = documents.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(LETTERS), F.lit(0))).alias("word"))
    counts = found.where(F.length("word") >= least_letters).groupBy("word").count()
    lower = counts.groupBy(F.translate("word", UPPER, UPPER.lower()).alias("word")).agg(F.sum("count").alias("n"))
    return lower.where(F.col("n") >= least_count)


#: Length of the common start of the least and the greatest word below an edge, which all words between share.
_SHARED = """aggregate(
    transform(sequence(cast(log2(length(least)) as int), 0, -1), i -> shiftleft(1, i)), 0,
    (n, step) -> if(n + step <= length(least) and substring(least, n + 1, step) = substring(greatest, n + 1, step), n + step, n))"""

#: What is left of a word after its next letter was replaced, or after a letter was put before it, must start as the edge ends.
_REPLACED = "letter > next and next <> '' and substring(word, position + 2, length(label) - 1) = substring(label, 2)"
_INSERTED = "substring(word, position + 1, length(label) - 1) = substring(label, 2)"


def _next_level(states: DataFrame) -> DataFrame:
    """Every state moved over one edge; `near` is the word that an edge leads to when it leads to one only.

    A state meets each letter of the alphabet at most once. Words that share a node
    are one join key, which adaptive execution splits when it grows too large.
    """
    edges = cut_lineage(
        states.where("edits = 0")
        .groupBy("backwards", "node", F.expr("substring(word, length(node) + 1, 1)").alias("letter"))
        .agg(F.min("word").alias("least"), F.max("word").alias("greatest"))
        .withColumn("child", F.expr(f"if(least = greatest, least, substring(least, 1, {_SHARED}))"))
        .selectExpr("backwards", "node", "letter", "if(least = greatest, least, null) as near", "child", "substring(child, length(node) + 1) as label")
    )
    states = states.withColumn("next", F.expr("substring(word, position + 1, 1)"))
    spelt = states.join(edges.withColumnRenamed("letter", "next"), ["backwards", "node", "next"])
    spelt = spelt.where("substring(word, position + 1, length(label)) = label")
    edited = states.where("edits = 0 and length(node) >= length(word) div 2").join(edges, ["backwards", "node"])
    edited = edited.where(f"letter <> '' and letter <> next and (({_REPLACED}) or ({_INSERTED}))")
    replaced, inserted = f"if({_REPLACED}, position + length(label), null)", f"if({_INSERTED}, position + length(label) - 1, null)"
    edited = edited.withColumn("position", F.explode(F.expr(f"array_compact(array({replaced}, {inserted}))")))
    moved = spelt.selectExpr("backwards", "word", "child as node", "position + length(label) as position", "edits", "near").union(
        edited.selectExpr("backwards", "word", "child", "position", "1", "near")
    )
    return moved.where("near is null or (edits = 1 and position = length(word))")


def near_words(words: DataFrame, least_letters: int = 6) -> DataFrame:
    """Every ordered pair `word`, `near` of distinct words one inserted, deleted or replaced letter apart.

    `words` holds distinct words of at least `least_letters` letters.
    """
    start = words.select(F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"), "word")
    states = start.select(
        "backwards", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")).alias("word")
    ).selectExpr("backwards", "word", f"substring(word, 1, {least_letters // 2}) as node", f"{least_letters // 2} as position", "0 as edits")
    states, found = cut_lineage(states), []
    while not states.isEmpty():
        moved = cut_lineage(_next_level(states))
        found.append(moved.where("near is not null"))
        states = moved.where("near is null").drop("near")
    if not found:
        return words.selectExpr("word", "word as near").limit(0)
    pairs = reduce(DataFrame.union, found).selectExpr(
        "if(backwards, reverse(word), word) as word", "if(backwards, reverse(near), near) as near"
    )
    return pairs.union(pairs.select("near", "word")).distinct()


def spelling_variants(documents: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """One row per word: word, form, root, n, n_near, form_n.

    `n_near` counts the words one letter away. `form` is the most frequent of them
    (ties: the first in code-point order) if it occurs at least `times` as often as
    the word, `form_n` its count; else both are null. `root` is where following the
    forms ends, the word itself if it has none. Null and empty texts hold no
    words, repeated rows count each time, and other columns are ignored.
    """
    words = cut_lineage(count_words(documents, text, least_letters, least_count))
    near = near_words(words.select("word"), least_letters).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    enough = -F.col("best.col1") >= times * F.col("n")
    judged = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.col1")).alias("form_n"),
    ))
    # Each round doubles the number of forms followed; counts grow with every form, so there are no circles.
    links = judged.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        beyond = links.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        longer = cut_lineage(links.join(beyond, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), "beyond"))
        links = longer.drop("beyond")
        if longer.where("beyond is not null").isEmpty():
            break
    return judged.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
