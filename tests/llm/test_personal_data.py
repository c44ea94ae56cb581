"""Texts with very many addresses, made up for the test."""

from __future__ import annotations

import time

from laborcost.llm import personal_data


def test_many_matches_are_found_in_bearable_time(spark):
    def seconds(n: int) -> float:
        text = " ".join(f"a{i}@b.example" for i in range(n))
        start = time.time()
        spans = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id int, text string")).first().spans
        assert [text[s.start:s.end] for s in spans] == text.split(" ")
        return time.time() - start

    seconds(300)
    assert seconds(16_000) < 8


def test_no_rows(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id int, text string")).count() == 0
