"""Groups documents whose sets of word shingles are alike, by T-occurrence search.

Two sets with a Jaccard similarity of at least ``t`` share at least ``T``, the
larger set's size times ``t``, of their shingles. Let each set leave out its
``T - c`` most frequent shingles: two similar sets still share ``c`` of the rest.

1. Every distinct set posts its rest, the short lists. A list's sets, sorted by
   size, fall apart where the sizes differ too much; the first set of each part
   leads it, and the pairs (leader, set) say which sets must meet. All leaders have
   one order. Two similar sets share ``c`` lists, so they still meet if each leaves
   out its first leaders, as long as those hold fewer than ``c`` of its lists.
2. The sets of one leader meet in a block, to which one text of each set is moved. Large blocks are cut into chunks, and
   every two chunks meet in a task of bounded size.
3. In a block, an inverted index answers T-occurrence queries by DivideSkip: the
   short lists are merged and counted, and sets with enough occurrences are looked
   up in the long ones. A set is only searched for if its links can still join groups.

A shingle's frequency comes from hashed counts over all documents. They only
choose the order in which shingles are left out, so their noise cannot lose a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborcost.llm.words import WHITE_SPACE, find_words, shingles, slices, uncollected
from laborcost.operators.closure import connected_labels
from laborcost.sources.storage import saved

# Hashed counters of shingle frequencies; every task emits at most so many rows.
COUNTERS = 1 << 16
# Hashed marks of the ids whose texts are needed; a text without a mark isn't moved.
MARKS = 1 << 21
# Shingles in one chunk of a block; a task holds two chunks.
CHUNK_SHINGLES = 2_000_000


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, text = shingles(find_words(texts, WHITE_SPACE), size)
    ends = np.searchsorted(text, np.arange(len(texts) + 1))
    return [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])]


def set_key(shingle_set: np.ndarray) -> bytes:
    return hashlib.blake2b(shingle_set.tobytes(), digest_size=16).digest()


def needed(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Shingles that a set of ``size`` shares with every set similar to it, at least."""
    return -(-size * percent // 100)


def occurrences(size: int) -> int:
    """Short lists, the ``c`` above, that a set of ``size`` shares with every similar set that is no smaller."""
    return 1 + size // 50


def _keys(keys: np.ndarray, repeats: np.ndarray) -> pa.Array:
    """Each 16-byte key so many times, as an Arrow column."""
    data = np.repeat(keys, repeats, axis=0)
    at = np.arange(len(data) + 1, dtype=np.int32) * 16
    return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(data))])


def _frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """How many shingles of all sets fall on each counter, as a power of two."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                every = np.concatenate(shingle_sets(part.column("text"), size))
                total += np.bincount((every % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(COUNTERS)), pa.array(total)], names=["counter", "n"])

    rows = texts.mapInArrow(count, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS)
    counts[rows.column("counter").to_numpy()] = rows.column("n").to_numpy()
    return np.log2(counts + 1).round(1)


def _postings(texts: DataFrame, size: int, percent: int, frequency: np.ndarray) -> DataFrame:
    """``shingle, size, key`` for the short lists of every set."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # of this task's rows: copies post once
        for batch in batches:
            for part in slices(batch, "text"):
                lists, keys = [], []
                for one in shingle_sets(part.column("text"), size):
                    key = set_key(one)
                    if len(one) and key not in seen:
                        seen.add(key)
                        rest = len(one) - int(needed(len(one), percent)) + occurrences(len(one))
                        order = np.lexsort((one, frequency[(one % np.uint64(COUNTERS)).astype(np.int64)]))
                        lists.append(one[order[:rest]])
                        keys.append((key, len(one)))
                if lists:
                    repeats = np.array([len(x) for x in lists])
                    raw = np.frombuffer(b"".join(k for k, _ in keys), np.uint8).reshape(-1, 16)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(lists).view(np.int64)), pa.array(np.repeat([n for _, n in keys], repeats)), _keys(raw, repeats)],
                        names=["shingle", "size", "key"])

    return texts.mapInArrow(post, "shingle bigint, size bigint, key binary")


def _leaders(postings: DataFrame, percent: int) -> DataFrame:
    """``leader, key, size``: for every set, first sets of its parts of lists, enough to meet all similar sets."""
    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, size, last, leader, leader_size = None, 0, b"", b"", 0
        lists: dict[tuple[bytes, bytes, int], int] = {}
        alone = True

        def emit() -> pa.RecordBatch:
            columns = list(zip(*lists)) or [[]] * 3
            return pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.binary(), pa.int64()))), pa.array(lists.values(), pa.int64())],
                                              names=["leader", "key", "size", "lists"])
        for batch in batches:
            with uncollected():
                for g, n, key in zip(*(c.to_pylist() for c in batch.columns)):
                    if g != shingle or n * percent > size * 100:
                        leader, leader_size, alone = key, n, True
                    elif key != last:
                        for member in ((leader, leader, leader_size), (leader, key, n))[not alone:]:
                            lists[member] = lists.get(member, 0) + 1
                        alone = False
                    shingle, size, last = g, n, key
            if len(lists) > 100_000:
                yield emit()
                lists.clear()
        yield emit()

    sorted_lists = postings.repartition("shingle").sortWithinPartitions("shingle", "size", "key")
    pairs = saved(sorted_lists.mapInArrow(lead, "leader binary, key binary, size bigint, lists bigint")
                  .groupBy("leader", "key", "size").agg(F.sum("lists").alias("lists")), "near-copies")
    # Near copies share many lists with a leader, chance neighbours few: those leaders come first and are left out.
    weights = pairs.groupBy("leader").agg((F.sum("lists") / F.count("*")).alias("weight"))
    so_far = F.sum("lists").over(Window.partitionBy("key").orderBy("weight", "leader").rowsBetween(Window.unboundedPreceding, 0))
    smaller = F.floor(F.col("size") * percent / 100)
    return (pairs.join(weights, "leader").withColumn("so_far", so_far).where(F.col("so_far") >= 1 + F.floor(smaller / 50))
            .select("leader", "key", "size"))


class Index:
    """An inverted index of the sets of one block."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets, self.sizes = sets, np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(np.concatenate(sets), kind="stable")
        shared, begins, counts = np.unique(np.concatenate(sets)[order], return_index=True, return_counts=True)
        self.owner, self.begins, self.counts = owner[order], begins, counts
        self.places = [np.searchsorted(shared, s) for s in sets]

    def similar(self, query: int, percent: int) -> np.ndarray:
        """The sets linked with set ``query``, by DivideSkip."""
        lists = self.places[query]
        lists = lists[np.argsort(self.counts[lists], kind="stable")]
        least = int(needed(len(lists), percent))
        n_long = min(least - 1, int(0.9 * least))  # leaves a few occurrences to count in the short lists
        short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
        spans = [self.owner[b:b + c] for b, c in zip(self.begins[short], self.counts[short])]
        met = np.bincount(np.concatenate(spans), minlength=len(self.sets))
        size = self.sizes[query]
        able = (met >= least - n_long) & (self.sizes * percent <= size * 100) & (size * percent <= self.sizes * 100)
        able[query] = False
        found = []
        for other in np.flatnonzero(able):
            theirs = self.places[other]
            at = np.minimum(np.searchsorted(theirs, long), len(theirs) - 1)
            both = met[other] + np.count_nonzero(theirs[at] == long)
            if 100 * both >= percent * (size + self.sizes[other] - both):
                found.append(other)
        return np.array(found, np.int64)


def link_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The number of each set's group, after all links that join groups.

    Sets made of the block's most common shingles are searched for first: they
    gather most of a group of near copies. Of two groups one is not the largest, so
    it is enough then to search for the sets outside the largest group.
    """
    index, group = Index(sets), np.arange(len(sets))
    def search(query: int) -> None:
        for other in index.similar(query, percent):
            if group[other] != group[query]:
                group[group == group[other]] = group[query]
    common = index.counts * 2 > len(sets)
    rank = np.argsort([-np.count_nonzero(common[p]) / len(p) for p in index.places], kind="stable")
    searched = set()
    for query in rank[:16]:
        search(query)
        searched.add(query)
    largest = np.bincount(group).argmax()
    for query in np.flatnonzero(group != largest):
        if query not in searched:
            search(query)
    return group


def _moved(texts: DataFrame, needed_ids: DataFrame, size: int) -> DataFrame:
    """``id, key, text`` of the rows whose id may be among the needed ones; at most ``MARKS`` numbers reach the driver."""
    mark = F.pmod(F.xxhash64("id"), F.lit(MARKS)).alias("mark")
    marks = np.zeros(MARKS, bool)
    marks[needed_ids.select(mark).distinct().toArrow().column("mark").to_numpy()] = True

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # of this task's rows: repeated rows are passed on once
        for batch in batches:
            for part in slices(batch.filter(pa.array(marks[batch.column("mark").to_numpy()])), "text"):
                keys = [set_key(s) for s in shingle_sets(part.column("text"), size)]
                new = [k not in seen and not seen.add(k) for k in zip(map(repr, part.column("id").to_pylist()), keys)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(keys, pa.binary()), part.column("text")],
                                                 names=["id", "key", "text"]).filter(pa.array(new, pa.bool_()))

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text", mark).mapInArrow(choose, f"id {kind}, key binary, text string")


def _links(blocks: DataFrame, size: int, percent: int) -> DataFrame:
    """``blocks`` (block, key, text) to links (a, b) that join the similar sets of each block."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, members = None, {}
        def ended() -> Iterator[pa.RecordBatch]:
            if len(members) > 1:
                keys, group = list(members), link_groups(list(members.values()), percent)
                first = {}
                pairs = [(first.setdefault(g, k), k) for g, k in zip(group, keys)]
                pairs = [p for p in pairs if p[0] != p[1]]
                yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.binary()) for i in (0, 1)], names=["a", "b"])
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                for b, key, one in zip(part.column("block").to_pylist(), part.column("key").to_pylist(), sets):
                    if b != block:
                        yield from ended()
                        block, members = b, {}
                    members[key] = one
        yield from ended()

    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(link, "a binary, b binary")


def near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_shingles, group`` for every row: rows with links between them, directly or
    through others, share a group, named by its smallest id.

    Words are runs between white space, A to Z lower-cased. A text of fewer words
    than a shingle has, but not none, is one shingle. A text without words, or null,
    has no shingles and is alone in its group. Equal texts are linked; repeated rows
    each give a row. A null id never names a group that has another id.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), shingle)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_key(s) if len(s) else None for s in sets], pa.binary())],
                    names=["id", "n_shingles", "key"])

    kind = texts.schema["id"].dataType.simpleString()
    rows = saved(texts.mapInArrow(keyed, f"id {kind}, n_shingles bigint, key binary"), "near-copies")
    first = rows.where("key is not null").groupBy("key").agg(F.min("id").alias("id"))

    only_text = texts.select("text")
    postings = _postings(only_text, shingle, percent, _frequencies(only_text, shingle))
    pairs = saved(_leaders(postings, percent), "near-copies")
    chunks = (pairs.groupBy("leader").agg(F.ceil(F.sum("size") / CHUNK_SHINGLES).cast("int").alias("chunks"), F.count("*").alias("members"))
              .where("members > 1").drop("members"))
    own = F.pmod(F.xxhash64("key"), F.col("chunks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda i: F.struct("leader", F.least(own, i), F.greatest(own, i)))
    blocks = pairs.join(chunks, "leader").select("key", F.explode(meets).alias("block"))
    blocks = saved(blocks.select("key", F.xxhash64("block").alias("block")).join(first, "key"), "near-copies")
    moved = _moved(texts, blocks.select("id"), shingle).alias("moved")
    same = (F.col("moved.key") == F.col("wanted.key")) & F.col("moved.id").eqNullSafe(F.col("wanted.id"))
    texts_of_blocks = moved.join(blocks.alias("wanted"), same).select("block", "moved.key", "moved.text")
    links = saved(_links(texts_of_blocks, shingle, percent), "near-copies")
    ends = links.select(F.col("a").alias("src"), F.col("b").alias("dst")).union(links.select("b", "a")).distinct()
    linked = connected_labels(ends).select(F.col("node").alias("key"), F.col("label").alias("root"))

    named = first.join(linked, "key", "left").select("key", "id", F.coalesce("root", "key").alias("root"))
    groups = named.groupBy("root").agg(F.min("id").alias("group"))
    return (rows.join(named.join(groups, "root").select("key", "group"), "key", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("group", "id").alias("group")))
