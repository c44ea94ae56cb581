"""The language model against probabilities worked out one by one, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest

from laborcost.llm import language_model


def invented_rows() -> list[tuple]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["É", "ab"]
    rows = [(i, " ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randint(0, 60)))) for i in range(120)]
    return [*rows, rows[3], rows[3], (None, "w1 w2"), (None, None), (500, None), (501, ""), (502, "W1\tW2  w3\n"), (503, "never seen words w1 w2"), (504, "w1 " * 5000)]


def probability(counts: Counter, denominator: float, context: tuple, word) -> float:
    """By the definition: counts after the context, and the shorter context as one word more."""
    if not context:
        return (counts[(word,)] + 0.1) / denominator
    return (counts[(*context, word)] + probability(counts, denominator, context[1:], word)) / (counts[context] + 1)


@pytest.mark.parametrize("block_bytes", [1 << 23, 500])
def test_scores_are_those_of_the_definition(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    rows, counts = invented_rows(), Counter()
    cut = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]
    for name, text in rows:
        if name is None or zlib.crc32(str(name).encode()) % 10:
            words = cut(text)
            counts.update(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    single = {g: n for g, n in counts.items() if len(g) == 1}
    denominator = sum(single.values()) + 0.1 * (len(single) + 1)
    for context in [("w1",), ("w1", "w2"), ("w39", "w1"), ("unseen", "w1")]:
        seen = sum(probability(counts, denominator, context, g[0]) for g in single)
        assert math.isclose(seen + probability(counts, denominator, context, "unseen"), 1)

    def score(text):
        words = cut(text)
        return sum(math.log10(probability(counts, denominator, tuple(words[max(0, i - 2):i]), w)) for i, w in enumerate(words))
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, block int, `range` string")
    found = sorted(((r["doc_id"], r["score"]) for r in language_model.score_texts(docs).collect()), key=order)
    for got, want in zip(found, sorted(((name, score(text)) for name, text in rows), key=order), strict=True):
        assert got[0] == want[0] and math.isclose(got[1], want[1], rel_tol=1e-9)


def test_an_empty_table_gives_no_rows(spark):
    assert language_model.score_texts(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
