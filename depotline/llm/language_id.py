"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One binary classifier per bit tells
the languages with a 1 from those with a 0 by the letter trigrams of the whole
text. Decoding adds up each classifier's loss against every codeword and picks
the language that loses least. Whether a text is ambiguous is judged by its
average evidence, as the sum over a long text favours one language by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.llm.arrow_text import blocks, text_bytes

UNDETERMINED = "und"
#: Letters in 6 bits: ASCII letters without case, other UTF-8 bytes folded, the rest 0.
LETTER = np.zeros(256, np.uint32)
LETTER[ord("a") : ord("z") + 1] = LETTER[ord("A") : ord("Z") + 1] = np.arange(1, 27)
LETTER[128:] = 27 + np.arange(128) % 37
ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[65:91] = ASCII_LETTER[97:123] = True
TRIGRAMS = 1 << 18
#: The score counts the evidence of a longer text as that of so many average trigrams.
SCORED_TRIGRAMS = 5


def trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The trigram that ends at each byte; the two before a text's start count as no letters."""
    letters = LETTER[data]
    one, two = np.zeros_like(letters), np.zeros_like(letters)
    one[1:], two[2:] = letters[:-1], letters[:-2]
    starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    one[starts] = two[starts] = 0
    two[starts[starts + 1 < len(data)] + 1] = 0
    return two << 12 | one << 6 | letters


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of 0/1 bits per language: all distinct splits for few languages, else spread random ones."""
    if languages <= 5:
        splits = np.arange(1 << max(languages - 1, 0))[1:] if languages > 1 else np.array([0])
        return np.array([(splits >> i) & 1 for i in range(languages)], np.int8)
    bits = 8 * int(np.ceil(np.log2(languages)))
    random, best, best_gap = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = random.integers(0, 2, (languages, bits), dtype=np.int8)
        gap = min((code[i] != code[:i]).sum(1).min() for i in range(1, languages))
        if gap > best_gap and (code.min(0) != code.max(0)).all():
            best, best_gap = code, gap
    return best


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    ambiguous_below: float

    def margins(self, data: np.ndarray, offsets: np.ndarray, block: int = 1 << 18) -> np.ndarray:
        """Per text and bit, the summed evidence for a 1."""
        grams, out = trigrams(data, offsets), np.zeros((len(offsets) - 1, self.code.shape[1]))
        for low in range(0, len(grams), block):
            high = min(low + block, len(grams))
            first = int(np.searchsorted(offsets, low, "right")) - 1
            last = int(np.searchsorted(offsets, high, "left"))
            texts = np.arange(first, last)
            texts = texts[offsets[texts] < offsets[texts + 1]]
            starts = np.maximum(offsets[texts], low) - low
            out[texts] += np.add.reduceat(self.weights[grams[low:high]], starts, axis=0)
        return out

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best language's number and its share of the decoded weight (0 to 1), whatever the text's length."""
        signs = 2.0 * self.code - 1
        margins = self.margins(data, offsets)
        best = np.logaddexp(0, -margins[:, None, :] * signs).mean(2).argmin(1)
        margins *= (SCORED_TRIGRAMS / np.maximum(np.diff(offsets), SCORED_TRIGRAMS))[:, None]
        loss = np.logaddexp(0, -margins[:, None, :] * signs).mean(2)
        weight = np.exp(loss.min(1, keepdims=True) - loss)
        return best, weight[np.arange(len(best)), best] / weight.sum(1)


def fit(
    documents: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
    sample_per_language: int = 5_000, smoothing: float = 0.5, ambiguous_below: float = 0.6,
) -> LanguageModel | None:
    """Learn from labelled rows; None if there are none.

    At most about `sample_per_language` rows of each language are read, chosen by a
    hash of `key`. What reaches the driver is one number per language and trigram
    that occurs, whatever the size of the table. Rows without text or language
    teach nothing.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return None
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, sample_per_language / sizes[name]))])
    chosen = rows.where(F.pmod(F.xxhash64("key", F.lit("language sample")), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            for name in set(names):
                data, offsets = text_bytes(batch.column("text").filter(pa.array(names == name)))
                for first, last in blocks(offsets, 1 << 20):
                    part = offsets[first : last + 1]
                    grams = trigrams(data[part[0] : part[-1]], part - part[0])
                    totals[name] = totals.get(name, 0) + np.bincount(grams, minlength=TRIGRAMS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used)), pa.array(used), pa.array(total[used])], ["lang", "gram", "n"])

    counted = chosen.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    totals = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), TRIGRAMS))
    place = {name: i for i, name in enumerate(languages)}
    counts[[place[x] for x in totals["lang"].to_pylist()], totals["gram"].to_numpy()] = totals["n"].to_numpy()
    seen = counts.sum(0) > 0
    shares = (counts + smoothing) / (counts.sum(1, keepdims=True) + smoothing * max(1, seen.sum()))
    code = codewords(len(languages))
    weights = np.zeros((TRIGRAMS, code.shape[1]), np.float32)
    for bit, ones in enumerate(code.T.astype(bool)):
        if ones.any() and not ones.all():
            weights[seen, bit] = np.log(shares[ones].mean(0) / shares[~ones].mean(0))[seen]
    return LanguageModel(languages, code, weights, ambiguous_below)


def identify(text: Column, model: LanguageModel | None) -> Column:
    """A struct per text: lang, score (0 to 1), ambiguous.

    Null texts, texts without a letter, and all texts if there is no model, are
    `und` with score 0. The model (a few MB whatever the corpus) travels with the task.
    """

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*(model.languages if model else []), UNDETERMINED], object)
        for texts in batches:
            all_data, all_offsets = text_bytes(texts)
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            for a, b in blocks(all_offsets, 1 << 20) if model else ():
                data, offsets = all_data[all_offsets[a] : all_offsets[b]], all_offsets[a : b + 1] - all_offsets[a]
                known = np.zeros(b - a, bool)
                known[np.searchsorted(offsets, np.flatnonzero(ASCII_LETTER[data]), "right") - 1] = True
                for i in np.flatnonzero(~known & (offsets[1:] > offsets[:-1])):
                    known[i] = any(map(str.isalpha, texts[a + int(i)].as_py()))
                found, share = model.predict(data, offsets)
                best[a:b], score[a:b] = np.where(known, found, best[a:b]), np.where(known, share, 0.0)
            unsure = score < (model.ambiguous_below if model else 1.0)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score), pa.array(unsure)], ["lang", "score", "ambiguous"])

    return predict(text)
