"""The stages that prepare a corpus, on rows made up for the tests."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def prose(name: str, n: int = 60) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


def test_one_row_of_each_group_stays(spark):
    near = lambda name: prose(name) + " end"
    rows = [(1, prose("a"), "x"), (1, prose("a"), "x"), (1, prose("a"), "w"),  # repeated rows
            (2, prose("b"), "x"), (None, near("b"), "x"),  # a near copy without an id
            (None, prose("c"), "x"), (None, prose("c"), "x"),
            (3, prose("d"), "x"), (4, near("d"), "x"), (4, prose("e"), "x"),  # one id with two texts
            (5, prose("f"), "x"), (5, prose("g"), "x"), (6, near("g"), "x"), (4, near("f"), "x"),
            (7, "", "x"), (8, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, place string")
    found = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    assert Counter(map(tuple, found.collect())) == Counter([
        (1, prose("a"), "w"), (2, prose("b"), "x"), (None, prose("c"), "x"), (3, prose("d"), "x"), (4, prose("e"), "x"),
        (5, prose("g"), "x"), (4, near("f"), "x"), (7, "", "x"), (8, None, "x")])


def test_documents_with_benchmark_passages_go(spark, tmp_path):
    spark.createDataFrame([("a", prose("item", 12))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, f"x {prose('item', 12)} y", "k"), (2, prose("clean"), "k"), (2, prose("clean"), "k"), (3, None, None), (None, "", "k"), (None, prose("item", 12), "k")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key string")
    found = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))
    assert found.columns == docs.columns
    assert Counter(map(tuple, found.collect())) == Counter(rows[1:5])
    assert corpus_pipeline.without_benchmark(spark, docs.where("false"), str(tmp_path)).count() == 0
