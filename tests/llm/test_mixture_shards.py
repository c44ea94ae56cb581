"""Shards against the laws they promise, on rows made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from laborcost.llm import mixture_shards


def invented_rows() -> list[tuple]:
    """One source with a third of the rows, many of a few rows, nulls, ties and repeated rows."""
    rng = random.Random(3)
    sources = ["hot"] * 400 + [f"s{rng.randrange(6)}" for _ in range(500)] + [f"single{i}" for i in range(90)] + [None] * 30
    rows = [(i, rng.choice(["", None, "é", "same text", f"text {i}"]), s, 1) for i, s in enumerate(sources)]
    return rows + [(5, "twice", "hot", 1)] * 7 + [(None, None, None, None)] * 3


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented_rows(), "doc_id bigint, text string, source string, shard int")


@pytest.mark.parametrize("bucket_rows", [1_000_000, 100])
def test_shards_are_even_and_match_the_mixture(docs, monkeypatch, bucket_rows):
    monkeypatch.setattr(mixture_shards, "BUCKET_ROWS", bucket_rows)
    found = mixture_shards.assign_shards(docs, shards=7).collect()
    rows = invented_rows()
    describe = lambda text: (len((text or "").encode()) + 1, zlib.crc32((text or "").encode()))
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter((i, *describe(t)) for i, t, *_ in rows)
    sizes = Counter(r.shard for r in found)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(n))
    of = {i: s for i, _, s, _ in rows[:1020]}
    for source, n in Counter(of.values()).items():
        parts = Counter(r.shard for r in found if r.doc_id is not None and r.doc_id != 5 and of[r.doc_id] == source)
        assert all(abs(parts[k] - n / 7) <= 8 for k in range(7)), source  # of 57, and chance moves the cuts
    singles = Counter(r.shard for r in found if r.doc_id is not None and (of[r.doc_id] or "").startswith("single"))
    assert len(singles) == 7  # small sources are spread over the shards


def test_shards_do_not_depend_on_the_order_of_rows(docs):
    key = lambda df: sorted(map(str, df.collect()))
    assert key(mixture_shards.assign_shards(docs)) == key(mixture_shards.assign_shards(docs.orderBy("text").repartition(5)))
    assert key(mixture_shards.assign_shards(docs)) != key(mixture_shards.assign_shards(docs, seed=1))


def test_no_rows(docs):
    assert mixture_shards.assign_shards(docs.where("false")).count() == 0


def test_written_shards_keep_rows_and_order(docs, tmp_path):
    mixture_shards.write_shards(docs, str(tmp_path / "out"), shards=3)
    places = {(r.doc_id, r.size, r.text_crc32): r for r in mixture_shards.assign_shards(docs, shards=3).collect()}
    written = []
    for shard in range(3):
        of_shard = [r["doc"] for f in sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet")) for r in pq.ParquetFile(f).read().to_pylist()]
        key = lambda r: (r["doc_id"], len((r["text"] or "").encode()) + 1, zlib.crc32((r["text"] or "").encode()))
        once = [places[key(r)] for r in of_shard if r["doc_id"] not in (5, None)]
        assert all(p.shard == shard for p in once) and [p.slot for p in once] == sorted(p.slot for p in once)
        written += [tuple(r.values()) for r in of_shard]
    assert Counter(written) == Counter(invented_rows())
