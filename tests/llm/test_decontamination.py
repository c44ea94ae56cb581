"""Long texts that are benchmark items through and through, made up for the test."""

from __future__ import annotations

import time

from laborcost.llm import decontamination


def test_time_follows_the_length_of_a_copied_item(spark):
    def seconds(n: int) -> float:
        text = " ".join(f"w{i}" for i in range(n))
        docs = spark.createDataFrame([(1, text), (2, "clean words only")], "doc_id int, text string")
        start = time.time()
        found = {r.doc_id: r for r in decontamination.find_leaks(docs, spark.createDataFrame([("a", text)], "item_id string, text string")).collect()}
        assert len(found[1].hit) == found[1].n_words == n and found[1]["items"] == ["a"] and found[2].hit is None
        return time.time() - start

    seconds(100)
    assert seconds(16_000) < 4 * max(seconds(4_000), 2)


def test_no_rows(spark):
    docs, items = spark.createDataFrame([(1, "some words")], "doc_id int, text string"), spark.createDataFrame([("a", "some words")], "item_id string, text string")
    assert decontamination.find_leaks(docs.where("false"), items).count() == 0
    assert [r.hit for r in decontamination.find_leaks(docs, items.where("false")).collect()] == [None]
