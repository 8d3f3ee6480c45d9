"""Operators on words: periodic runs and spelling variants against brute force, toxicity on held-out texts. All rows are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from depotline.llm import spelling_variants, toxicity, word_runs

ODD_TEXTS = [None, "", " \n", "a", "no " * 9_000, "x" * 30_000, "Ünï 日本 \x0b日本 日本\t日本 日本 日本", "same text", "same text"]


def slow_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i + period - start >= max(6, 4 * period):
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("seed", range(3))
def test_runs_match_brute_force(spark, seed):
    made, texts = random.Random(seed), list(ODD_TEXTS)
    for _ in range(300):
        letters, words = "abcde"[: made.choice([1, 2, 3, 5])], []
        while len(words) < made.randint(0, 60):
            piece = [made.choice(letters) for _ in range(made.randint(1, 6))]
            words += (piece * made.choice([1, 1, 5, 9]))[: made.randint(1, 40)]
        texts.append(made.choice([" ", "\n", "  "]).join(words))
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = rows.select("doc_id", word_runs.collapse_runs(F.col("text")).alias("found")).orderBy("doc_id").collect()
    for text, (_, got) in zip(texts, found):
        words = [w for w in (text or "").replace("\x0b", " ").split() if w]
        runs = slow_runs(words)
        assert [tuple(r) for r in got["runs"]] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert got["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert got["words"] == len(words)


def test_runs_of_an_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(word_runs.collapse_runs(F.col("text"))).count() == 0


def test_runs_in_a_text_longer_than_a_block(spark):
    text = "one two three " + "buy now " * 300_000 + "end"
    (got,) = spark.createDataFrame([(text,)], "text string").select(word_runs.collapse_runs(F.col("text")).alias("r")).collect()
    assert [tuple(r) for r in got["r"]["runs"]] == [(3, 600_000, 2)]
    assert got["r"]["collapsed"] == "one two three buy now end"


def one_edit_apart(a: str, b: str) -> bool:
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and (a[i + 1 :] == b[i + 1 :] or a[i:] == b[i + 1 :] or a[i + 1 :] == b[i:])


def test_spelling_variants_match_brute_force(spark):
    made = random.Random(5)
    words = {"".join(made.choice(letters) for _ in range(made.randint(5, 9))) for letters in ["ab"] * 300 + ["abcé"] * 60}
    long = "x" * 3_000
    words |= {long, long + "y", long[:1_500] + "z" + long[1_500:], "y" + long[1:]}
    counts = {w: made.choice([4, 5, 6, 30, 200]) if len(w) < 100 else 5 for w in words}
    texts = [" ".join([w] * n) for w, n in counts.items()] + [None, "", "1234 -", "ABABABAB"]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    counts["abababab"] = counts.get("abababab", 0) + 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    expected = {}
    near = {w: [u for u in counts if one_edit_apart(w, u)] for w in counts}
    forms = {w: min(near[w], key=lambda u: (-counts[u], u), default=None) for w in counts}
    forms = {w: f if f and counts[f] >= 5 * counts[w] else None for w, f in forms.items()}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        expected[word] = (word, forms[word], root, n, len(near[word]), counts.get(forms[word]))
    found = {r["word"]: tuple(r) for r in spelling_variants.spelling_variants(table).collect()}
    assert found == expected
    assert any(root not in (form, word) for word, form, root, *_ in expected.values())
    assert spelling_variants.spelling_variants(table.limit(0)).count() == 0


def test_toxicity_of_held_out_texts_and_new_spellings(spark):
    made = random.Random(2)
    plain = ["".join(made.choice("aeioulmnrst") for _ in range(made.randint(3, 8))) for _ in range(300)]
    rows = []
    for i in range(600):
        words = made.choices(plain, k=made.randint(20, 60))
        if i % 5 == 0:
            words[:: 12] = made.choices(["wertlosig", "drecksack", "schwachkopf"], k=len(words[:: 12]))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    unread = table.selectExpr("doc_id + 1000 as doc_id", "cast(null as string) as text", "toxic").limit(3)
    labels = table.union(unread).where("doc_id < 400 or doc_id >= 1000").select("doc_id", "toxic")
    model = toxicity.fit(table.union(unread).drop("toxic"), labels.union(labels))
    scored = table.where("doc_id >= 400").select("toxic", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert sum((r["score"] >= 0.5) == bool(r["toxic"]) for r in scored) >= 0.97 * len(scored)
    misspelt = " ".join(plain[:20] + ["drecksak", "schwachkopff"])
    texts = spark.createDataFrame([(t,) for t in [" ".join(plain[:22]), misspelt, *ODD_TEXTS]], "text string")
    clean, toxic, *odd = [r[0] for r in texts.coalesce(1).select(toxicity.toxicity(F.col("text"), model)).collect()]
    assert clean < 0.5 <= toxic
    assert all(0 <= score <= 1 for score in odd) and odd[0] == odd[1] == odd[2] and odd[-1] == odd[-2]


def test_toxicity_without_two_labels_scores_zero(spark):
    table = spark.createDataFrame([(1, "a b c", 0), (2, "d", None)], "doc_id long, text string, toxic int")
    assert toxicity.fit(table, table) is None and toxicity.fit(table, table.limit(0)) is None
    assert [r[0] for r in table.select(toxicity.toxicity(F.col("text"), None)).collect()] == [0.0, 0.0]
