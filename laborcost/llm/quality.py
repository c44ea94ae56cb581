"""Judges the quality of texts: fixed rules, and a classifier trained on labelled rows.

The classifier is a logistic regression over hashed word n-grams and character
n-grams, each by its share of the text's n-grams. It is fitted on a bounded
sample of the labelled rows, three quarters for the weights and one quarter to
calibrate them into probabilities. Texts are scored in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcost.llm.words import AS_IS, WHITE_SPACE, find_words, scrambled, shingles, slices, text_bytes

# Labelled rows that the classifier is fitted on, at most.
TRAINING_ROWS = 4000
# A text is kept from this probability of good quality on.
KEEP_FROM = 0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BUCKET_BITS = 16
CHARACTERS = 4
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of each text; null counts as empty. Words are runs between white space."""
    words = find_words(texts, WHITE_SPACE, AS_IS)
    data, at = text_bytes(texts)
    up_to = lambda flags: np.concatenate([[0], np.cumsum(flags)])[at]
    # A character begins at every byte that doesn't continue one.
    characters = np.diff(up_to(~WHITE_SPACE[data] & ((data & 0xC0) != 0x80)))
    symbols = np.diff(up_to(_SYMBOLS[data]))

    repeated = np.zeros(len(words.hashes) + 2, bool)
    hashes, text = shingles(words, 3)
    first = np.flatnonzero(np.arange(len(words.hashes)) + 3 <= np.repeat(words.first[1:], words.counts))
    whole = words.counts[text] >= 3
    _, group, size = np.unique(scrambled(hashes[whole] + text[whole].astype(np.uint64)), return_inverse=True, return_counts=True)
    for k in range(3):
        repeated[first[size[group] > 1] + k] = True
    n_repeated = np.diff(np.concatenate([[0], np.cumsum(repeated)])[words.first])

    def copies(text: str | None) -> int:
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
        return len(lines) - len(set(lines))
    return {"n_words": words.counts, "word_chars": characters, "n_symbols": symbols,
            "n_dup_lines": np.array([copies(t) for t in texts.to_pylist()], np.int64), "n_repeat_words": n_repeated}


def failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Texts that are too short or mostly repeat themselves."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bucket and the text of every n-gram: single words, word pairs, and characters (as bytes)."""
    words = find_words(texts, WHITE_SPACE, AS_IS)
    shift, size = np.uint64(64 - BUCKET_BITS), 1 << BUCKET_BITS
    for k in (1, 2):
        hashes, text = shingles(words, k)
        yield (hashes >> shift).astype(np.int64) + (k - 1) * size, text
    data, at = text_bytes(texts)
    n = max(len(data) - CHARACTERS + 1, 0)
    grams = sum((data[k:n + k].astype(np.uint64) << np.uint64(8 * k) for k in range(CHARACTERS)), np.zeros(n, np.uint64))
    text = np.repeat(np.arange(len(texts)), np.diff(at))[:n]
    inside = np.arange(n) + CHARACTERS <= at[text + 1]
    yield (scrambled(grams[inside]) >> shift).astype(np.int64) + 2 * size, text[inside]


@dataclass
class Classifier:
    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, texts: pa.Array) -> np.ndarray:
        """Of good quality, for each text."""
        total = np.zeros(len(texts))
        for bucket, text in features(texts):
            count = np.bincount(text, minlength=len(texts))
            total += np.bincount(text, self.weights[bucket], len(texts)) / np.maximum(count, 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * total + self.offset, -50, 50)))


def _fit(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Gradient descent with Adam's step sizes."""
    x, mean, square = start, np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x = x - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return x


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "quality") -> Classifier:
    """A classifier fitted on at most ``rows`` labelled ids, chosen by the hash of the id.

    Labels without an id or a value are left out, and so are those without a
    document. Without labels of both kinds every text gets probability 1.
    """
    chosen = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("good"))
              .dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(rows))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).dropna()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                buckets, shares = [], []
                found = [(b, t, np.searchsorted(t, np.arange(len(part) + 1))) for b, t in features(part.column("text"))]
                for i in range(len(part)):
                    pairs = [np.unique(b[at[i]:at[i + 1]], return_counts=True) for b, _, at in found]
                    buckets.append(np.concatenate([b for b, _ in pairs]).astype(np.int32))
                    shares.append(np.concatenate([n / max(n.sum(), 1) for _, n in pairs]).astype(np.float32))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("good"), pa.array(buckets, pa.list_(pa.int32())),
                                                  pa.array(shares, pa.list_(pa.float32()))], names=["id", "good", "buckets", "shares"])

    # At most ``rows`` labels: small enough for every task, whatever the tables' sizes.
    kind = texts.schema["id"].dataType.simpleString()
    sample = (texts.join(F.broadcast(chosen), "id").select("id", "good", "text")
              .mapInArrow(extract, f"id {kind}, good int, buckets array<int>, shares array<float>").toArrow().sort_by("id"))
    good = sample.column("good").to_numpy() == 1
    weights = np.zeros(3 << BUCKET_BITS)
    if len(set(good)) < 2:
        return Classifier(weights, 0.0, 50.0)
    buckets, shares = (sample.column(c).combine_chunks() for c in ("buckets", "shares"))
    row = np.repeat(np.arange(len(good), dtype=np.int32), buckets.value_lengths().to_numpy())
    bucket, share = buckets.flatten().to_numpy(), shares.flatten().to_numpy()
    parts = [slice(i, i + (1 << 20)) for i in range(0, len(row), 1 << 20)]  # bounds the arrays made in each step
    fold = np.arange(len(good)) % 4 == 3
    balance = np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean())) * ~fold

    def totals(w: np.ndarray) -> np.ndarray:
        return sum(np.bincount(row[p], w[bucket[p]] * share[p], len(good)) for p in parts)

    def gradient(w: np.ndarray) -> np.ndarray:
        error = (1 / (1 + np.exp(-np.clip(totals(w), -50, 50))) - good) * balance
        return sum(np.bincount(bucket[p], error[row[p]] * share[p], len(w)) for p in parts) / len(good) + 1e-7 * w
    weights = _fit(gradient, weights, 120, 0.5)

    total = totals(weights)[fold]
    if len(set(good[fold])) < 2:
        return Classifier(weights, 1.0, 0.0)
    spread = total.std() + 1e-9
    def slope(x: np.ndarray) -> np.ndarray:
        error = 1 / (1 + np.exp(-np.clip(x[0] * total / spread + x[1], -50, 50))) - good[fold]
        return np.array([(error * total / spread).mean(), error.mean()]) + 1e-3 * x * [1, 0]
    fitted = _fit(slope, np.array([1.0, 0.0]), 500, 0.05)
    return Classifier(weights, fitted[0] / spread, fitted[1])


def judge(docs: DataFrame, model: Classifier, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, the counts of ``STATISTICS``, ``base_failed``, ``probability`` and ``kept`` for every row.

    A null or empty text has no words and fails the fixed rules. Other columns
    are left out, so their names cannot clash. Repeated rows each give a row.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text")
                counts, probability = statistics(texts), model.probability(texts)
                bad = failed(counts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *(pa.array(counts[c].astype(np.int64)) for c in STATISTICS),
                     pa.array(bad), pa.array(probability), pa.array(~bad & (probability >= KEEP_FROM))],
                    names=["id", *STATISTICS, "base_failed", "probability", "kept"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {', '.join(f'{c} bigint' for c in STATISTICS)}"
    return rows.mapInArrow(score, f"{schema}, base_failed boolean, probability double, kept boolean").withColumnRenamed("id", id_column)


def keep_good(docs: DataFrame, model: Classifier, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all columns, whose text is kept."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column):
                texts = part.column(text_column)
                yield part.filter(pa.array(~failed(statistics(texts)) & (model.probability(texts) >= KEEP_FROM)))
    return docs.mapInArrow(choose, docs.schema)
