"""Spelling groups against a comparison of all words. The texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from laborcost.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def invented_texts() -> list[str | None]:
    rng = random.Random(5)
    base = ["".join(rng.choices("abcdeé", k=rng.randint(5, 9))) for _ in range(60)]
    words = []
    for word in base:
        for _ in range(rng.randint(1, 5)):
            words += [word] * rng.choice([1, 3, 3, 7, 20])
            i = rng.randrange(len(word) + 1)
            word = rng.choice([word[:i] + word[i + 1:], word[:i] + "ß" + word[i + 1:], word[:i] + "a" + word[i:]])
    words += ["aaaaa", "aaaaaa", "aaaaaaa"] * 3 + ["é" * 3000] * 3 + ["é" * 2999 + "a"] * 6 + ["Ābcde", "日本abcde", "x", "ABCDE"] * 4
    rng.shuffle(words)
    return [rng.choice([" ", "-", "\n", "1"]).join(words[i:i + 30]) for i in range(0, len(words), 30)] + ["", None, "a"]


@pytest.mark.parametrize("symbols", [8, 1])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, symbols):
    monkeypatch.setattr(spelling, "SYMBOLS", symbols)
    texts = invented_texts()
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(5)
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    forms, want = {}, {}
    for word, n in words.items():
        near = [w for w in words if one_edit(w, word)]
        usual = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = usual if usual and words[usual] >= 2 * n else None
        want[word] = (forms[word], n, len(near), words.get(forms[word]))
    found = {r.word: r for r in spelling.group_variants(docs).collect()}
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in found.items()} == want
    for word, row in found.items():
        while forms[word]:
            word = forms[word]
        assert row.root == word
    assert len(set(words)) > 50 and sum(f is not None for f in forms.values()) > 10


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("ab ab ab",)], "text string")
    assert spelling.group_variants(docs).count() == 0
    assert spelling.group_variants(docs.where("false")).count() == 0


def test_no_table_of_words_is_sent_through_the_driver(spark):
    words = spark.createDataFrame([("house", 9), ("hause", 3)], "word string, n bigint")
    texts = spark.createDataFrame([("house house house",)], "text string")
    for found in (spelling.near_words(words), spelling.group_variants(texts)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
