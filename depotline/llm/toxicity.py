"""Toxicity of texts, judged by the letters inside their words.

Every word, marked at both ends, is a bag of character n-grams, and every
n-gram has a vector. A text is the average of its n-grams' vectors, and a linear
softmax over that average tells toxic texts from others. Vectors and softmax are
trained together in numpy. A misspelt insult that no training text holds still
shares most n-grams, and so its score, with the known spelling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.llm.arrow_text import blocks, ranges, text_bytes

BUCKETS = 1 << 18
GRAM_LENGTHS = (3, 4, 5, 6)


def word_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of all words end to end, and how many each word has.

    A word shorter than the shortest n-gram, marks included, is one n-gram itself.
    """
    marked = pc.binary_join_element_wise(" ", words, " ", "")
    letters = np.frombuffer("".join(marked.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = pc.utf8_length(marked).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    owners, found = [], []
    code = np.zeros(len(letters), np.uint64)
    for n in range(1, max(GRAM_LENGTHS) + 1):
        # The code of the n letters from each position on, as far as the text reaches.
        code = code[: len(letters) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + letters[n - 1 :] + np.uint64(n)
        if n in GRAM_LENGTHS:
            counts = np.maximum(sizes - n + 1, 0)
            at = ranges(starts, counts)
            mixed = code[at] ^ (code[at] >> np.uint64(29))
            found.append((mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - 18))
            owners.append(np.repeat(np.arange(len(sizes)), counts))
    owner, gram = np.concatenate(owners), np.concatenate(found).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    return gram[order], np.bincount(owner, minlength=len(sizes))


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For every word its text's number and its place in the third value, the distinct words in lower case."""
    lists = pc.split_pattern_regex(pc.utf8_lower(texts.fill_null("")), r"[^\pL\pM]+")
    coded = lists.flatten().dictionary_encode()
    owner = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    place = coded.indices.to_numpy()
    real = np.asarray(pc.not_equal(coded.dictionary, ""))[place] if len(place) else np.zeros(0, bool)
    return owner[real], place[real], coded.dictionary


@dataclass(frozen=True)
class ToxicityModel:
    """`vectors` per n-gram bucket, and the softmax: `weights` (vector length x 2) and `bias`."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of each text to be toxic."""
        owner, place, words = text_words(texts)
        evidence = np.zeros(len(texts))
        if len(owner):
            grams, sizes = word_grams(words)
            # Averaging and the softmax's first step are linear, so each n-gram enters as one number.
            one = self.vectors @ (self.weights[:, 1] - self.weights[:, 0])
            sums = np.bincount(np.repeat(np.arange(len(sizes)), sizes), one[grams], minlength=len(sizes))
            evidence = np.bincount(owner, sums[place], len(texts)) / np.maximum(np.bincount(owner, sizes[place], len(texts)), 1)
        return 1 / (1 + np.exp(-np.clip(evidence + self.bias[1] - self.bias[0], -30, 30)))


def _gram_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per labelled text the n-grams it holds and the share of each."""
    for batch in batches:
        owner, place, words = text_words(batch.column("text"))
        grams, sizes = word_grams(words)
        ends = np.cumsum(sizes)
        held, shares = [], []
        for i in range(batch.num_rows):
            first, last = np.searchsorted(owner, [i, i + 1])
            used, times = np.unique(place[first:last], return_counts=True)
            at = ranges(ends[used] - sizes[used], sizes[used])
            found, back = np.unique(grams[at], return_inverse=True)
            total = np.bincount(back, np.repeat(times, sizes[used]), len(found))
            held.append(found.astype(np.int32))
            shares.append((total / max(1, total.sum())).astype(np.float32))
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(held, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], ["label", "grams", "shares"])


def train(
    labels: np.ndarray, sizes: np.ndarray, grams: np.ndarray, shares: np.ndarray, size: int = 8, least_texts: int = 30,
    steps: int = 200, batch: int = 256, rate: float = 0.3, seed: int = 1,
) -> ToxicityModel:
    """Learn n-gram vectors and softmax together by gradient descent with momentum.

    Text i holds the next `sizes[i]` of `grams`, each with its share of the text. N-grams of fewer than
    `least_texts` texts (fewer if there are not ten times as many of the rarer label) keep a
    zero vector: by chance alone, most of them occur in texts of one kind only. A common
    n-gram's vector is kept shorter, by the root of its mean share.
    """
    random = np.random.default_rng(seed)
    enough = np.clip(np.bincount(labels, minlength=2).min() // 10, 2, least_texts)
    known = np.flatnonzero(np.bincount(grams, minlength=BUCKETS) >= enough)
    column = np.full(BUCKETS, -1, np.int32)
    column[known] = np.arange(len(known))
    scale = (1 / np.sqrt(np.bincount(grams, shares, BUCKETS)[known] / len(labels))).astype(np.float32)
    grams = column[grams]
    kept = grams >= 0
    bounds = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], np.cumsum(sizes)])]
    grams, values = grams[kept], shares[kept]
    values *= scale[grams]
    vectors = random.normal(0, 0.01, (len(known), size)).astype(np.float32)
    weights = random.normal(0, 0.3, (size, 2)).astype(np.float32)
    bias = np.log(np.bincount(labels, minlength=2) + 1.0).astype(np.float32)
    moving = [np.zeros_like(p) for p in (vectors, weights, bias)]
    epochs = -(-steps * batch // len(labels))
    for epoch in range(epochs):
        order = random.permutation(len(labels))
        for first in range(0, len(order), batch):
            chosen = order[first : first + batch]
            lengths = bounds[chosen + 1] - bounds[chosen]
            at = ranges(bounds[chosen], lengths)
            owner, held, value = np.repeat(np.arange(len(chosen)), lengths), grams[at], values[at]
            by_gram = vectors @ weights
            logits = np.stack([np.bincount(owner, by_gram[held, k] * value, len(chosen)) for k in (0, 1)], 1) + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            gap = chance / chance.sum(1, keepdims=True) - np.eye(2)[labels[chosen]]
            gap /= len(chosen)
            pull = np.stack([np.bincount(held, gap[owner, k] * value, len(known)) for k in (0, 1)], 1).astype(np.float32)
            slopes = pull @ weights.T, vectors.T @ pull, gap.sum(0)
            for parameter, slope, move in zip((vectors, weights, bias), slopes, moving):
                move *= 0.9
                move -= (rate * (1 - epoch / epochs) * slope).astype(np.float32)
                parameter += move
    placed = np.zeros((BUCKETS, size), np.float32)
    placed[known] = vectors * scale[:, None]
    return ToxicityModel(placed, weights, bias)


def fit(
    documents: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", key: str = "doc_id", sample_per_class: int = 2_500,
) -> ToxicityModel | None:
    """Learn from `documents` whose `key` is in `labels` with a 0 or 1; None unless both occur.

    About `sample_per_class` keys of each label at most are read, chosen by a hash, and
    only the n-gram shares of their texts reach the process that trains. A key that has both labels
    counts as 1. Of several texts with one key, the first in order is read; null texts teach nothing.
    """
    known = labels.groupBy(F.col(key).alias("key")).agg(F.max(F.col(label).cast("int")).alias("label")).where("label in (0, 1)")
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    share = F.when(F.col("label") == 1, min(1.0, sample_per_class / sizes[1])).otherwise(min(1.0, sample_per_class / sizes[0]))
    chosen = known.where(F.pmod(F.xxhash64("key", F.lit("toxicity sample")), F.lit(1_000_000)) < share * 1_000_000)
    # The sample is small enough to send to every task, so that no other text moves.
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    rows = rows.groupBy("key", "label").agg(F.min("text").alias("text")).where("text is not null")
    table = rows.select("text", "label").mapInArrow(_gram_shares, "label int, grams array<int>, shares array<float>").toArrow()
    classes = table["label"].to_numpy().astype(np.int64)
    if len(set(classes.tolist())) < 2:
        return None
    grams = table["grams"].combine_chunks()
    model = train(classes, np.diff(grams.offsets.to_numpy()), grams.flatten().to_numpy(), table["shares"].combine_chunks().flatten().to_numpy())
    # The rarer label fills more of the sample than of the labels; the bias makes up for that.
    return replace(model, bias=model.bias + np.log([sizes[0], sizes[1]]) - np.log(np.bincount(classes)))


def toxicity(text: Column, model: ToxicityModel | None) -> Column:
    """The probability (0 to 1) of each text to be toxic.

    Null texts and texts without a letter get the share of toxic texts the model
    learned from; without a model every text gets 0. The model (8 MB whatever the
    corpus) travels with the task.
    """

    @F.arrow_udf("double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = np.zeros(len(texts))
            offsets = text_bytes(texts)[1]
            for first, last in blocks(offsets, 1 << 21) if model else ():
                scores[first:last] = model.score(texts.slice(first, last - first))
            yield pa.array(scores)

    return predict(text)
