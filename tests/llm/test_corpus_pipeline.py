"""The corpus pipeline over small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_text_operators import DOCUMENTS, ODD_TEXTS, words


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    clean = [words(i, 80) for i in range(20)]
    leak = words(500, 40)
    texts = clean + [clean[0], clean[1].upper(), f"{words(90, 30)} {leak} {words(91, 30)}"] + ODD_TEXTS
    rows = [(i, t, "en" if i % 2 else None, "site", len(t or ""), "own") for i, t in enumerate(texts)]
    spark.createDataFrame(rows + rows[:2], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = [r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert len(kept) == len(set(kept))
    assert set(range(20)) <= set(kept) and not {20, 21, 22} & set(kept)


def test_pipeline_accepts_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_long_texts_of_no_known_language_go(spark):
    parts = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ung", "eit", "ver"], "zz": ["eau", "oux", "ment", "tre"]}
    made = random.Random(4)
    text = {lang: [" ".join("".join(made.choices(some, k=3)) for _ in range(200)) for _ in range(20)] for lang, some in parts.items()}
    rows = [(i, t, lang) for lang in parts for i, t in enumerate(text[lang])]
    # Made-up texts of random letters: each favours some language a little, and the more the longer it is.
    mixed = [(100 + i, "".join(made.choices("katomiruschngev ", k=3_000)), None) for i in range(5)]
    df = spark.createDataFrame(rows + mixed, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, df, "").collect()
    assert sorted(r["text"] for r in kept) == sorted(t for _, t, _ in rows)


def test_one_row_per_group_with_missing_and_repeated_ids(spark):
    a, b, c, d = (words(i, 80) for i in range(4))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (7, d), (9, a), (8, a)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.without_near_duplicates(spark, df, "").collect()]
    assert sorted(kept, key=str) == sorted([(8, a), (None, b), (7, c), (7, d)], key=str)
