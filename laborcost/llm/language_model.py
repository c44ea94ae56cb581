"""Scores texts with a trigram language model, run as a weighted backoff automaton.

Every word, pair and triple of the training texts is counted. The smoothed ones are
the automaton's arcs, and words and pairs its states. A state without an arc for the
next word fails over to the state of the shorter context, at the cost of a backoff
weight. One pass from left to right carries the state and adds up log10 probabilities.

The model is never in one place. Texts are dealt into blocks of bounded size, and a
block asks once for each n-gram in it. N-grams are counted in ranges of their hashes,
which answer the blocks that asked, so every block gets just the arcs that its texts need.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborcost.llm.words import WHITE_SPACE, find_words, scrambled, slices
from laborcost.sources.storage import saved

# Bytes of text in a block, about.
BLOCK_BYTES = 1 << 22
# Added to the count of every word, seen or not.
SMOOTHING = 0.1
# The shorter context weighs as much as so many words seen after the longer one.
BACKOFF = 1.0
END = np.uint64(1)
# N-grams are known by hashes of so many bits, and one more whenever the number of blocks doubles: about
# one in 16 million shares its hash, however many there are. The lowest bit tells single words.
HASH_BITS = 45
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def held_out(id_column: Column) -> Column:
    """One in ten ids, by the CRC-32 of the id's text. A null id is never held out."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's word hashes and then its end's, and where each text begins."""
    words = find_words(texts, WHITE_SPACE)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def n_grams(texts: pa.Table, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every token, of it with the one before and with the two before (three rows), and where
    each text begins. Where a text has too few tokens before, the hash is 0."""
    parts = [tokens(part.column("text")) for batch in texts.to_batches() for part in slices(batch, "text", 1 << 20)]
    hashes = np.concatenate([h for h, _ in parts])
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f) for _, f in parts]))])
    place = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
    found = np.empty((3, len(hashes)), np.uint64)
    found[0] = hashes
    for size in (1, 2):
        found[size] = np.where(place >= size, scrambled(np.roll(found[size - 1], 1) * _PAIR + hashes), 0)
    cut = np.uint64(64 - bits)
    found[0] = found[0] >> cut | np.uint64(1)
    found[1:] = found[1:] >> cut & ~np.uint64(1)
    return found, first


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers compressed, all first bytes before all second ones and so on, so that small numbers take little."""
    out = pa.BufferOutputStream()
    with pa.CompressedOutputStream(out, "zstd") as stream:
        stream.write(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes())
    return out.getvalue().to_pybytes()


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(pa.CompressedInputStream(pa.BufferReader(data), "zstd").read(), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal numbers begins."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])


def ask(texts: pa.Table, bits: int, width: int) -> Iterator[tuple[int, bytes, bytes]]:
    """For each range of ``width`` hashes: the distinct n-grams of a block's texts in it, and how often training texts have them."""
    found, first = n_grams(texts, bits)
    learn = np.repeat(~texts.column("held_out").to_numpy(), np.diff(first))
    both = np.sort((found << np.uint64(1) | learn).ravel())
    gram = both >> np.uint64(1)
    starts = _runs(gram)
    n, gram = np.add.reduceat(both & np.uint64(1), starts), gram[starts]
    ranges = gram // np.uint64(width)
    edges = [*_runs(ranges).tolist(), len(ranges)]
    for a, b in zip(edges, edges[1:]):
        yield int(ranges[a]), packed(np.diff(gram[a:b], prepend=np.uint64(0))), packed(n[a:b])


def answer(asked: pa.Table) -> tuple[list[bytes], int, int]:
    """The counts over all blocks of the n-grams that each block asked for; and how many words were counted, and how many distinct ones."""
    parts = [np.cumsum(unpacked(g), dtype=np.uint64) for g in asked.column("grams").to_pylist()]
    gram, n = np.concatenate(parts), np.concatenate([unpacked(c) for c in asked.column("counts").to_pylist()])
    order = np.argsort(gram, kind="stable")
    gram = gram[order]
    starts = _runs(gram)
    total = np.add.reduceat(n[order], starts)
    n[order] = np.repeat(total, np.diff(starts, append=len(gram)))
    words = total[(gram[starts] & np.uint64(1)) == 1]
    return [packed(c) for c in np.split(n, np.cumsum([len(p) for p in parts])[:-1])], int(words.sum()), int((words > 0).sum())


def traverse(steps: Iterable[tuple[float, float, float, float, float, bool]]) -> float:
    """Runs the automaton over one text and returns the text's log10 probability.

    A step holds the weights of the word's arcs from a state of two words, of one word and
    of none (0 where there is no arc), the weights of failing over from two words and from one, and
    whether the word is a state.
    """
    state, total = 0, 0.0
    for after_two, after_one, alone, fail_two, fail_one, known in steps:
        if state == 2:
            if after_two:
                total += after_two
                continue
            total += fail_two
            state = 1
        if state == 1:
            if after_one:
                total += after_one
                state = 2
                continue
            total += fail_one
        total += alone
        state = 1 if known else 0
    return total


def weights(counts: np.ndarray, denominator: float) -> list[np.ndarray]:
    """The columns of ``traverse``'s steps, from how often each word, pair and triple occurs (three rows).

    After a context seen ``c`` times, a word seen ``n`` times has the probability
    ``(n + BACKOFF * p) / (c + BACKOFF)``, where ``p`` is that after the shorter context.
    So the probabilities of all words after any context add up to one.
    """
    one, two, three = counts.astype(np.float64)
    context_one, context_two = np.roll(one, 1), np.roll(two, 1)
    alone = (one + SMOOTHING) / denominator
    after_one = (two + BACKOFF * alone) / (context_one + BACKOFF)
    after_two = (three + BACKOFF * after_one) / (context_two + BACKOFF)
    return [np.where(three > 0, np.log10(after_two), 0), np.where(two > 0, np.log10(after_one), 0), np.log10(alone),
            np.log10(BACKOFF / (context_two + BACKOFF)), np.log10(BACKOFF / (context_one + BACKOFF)), one > 0]


def score_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every row.

    The model learns from rows that aren't held out. Tokens are words between white
    space, A to Z lower-cased, and each text's end. ``base_score`` adds up the
    words' own smoothed log10 probabilities, ``score`` the model's. A null text is
    empty: its end is its only token. Repeated rows each count and give a row; rows
    equal in id and text share a block. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_column).alias("id"), held_out(F.col(id_column)).alias("held_out"), F.col(text_column).cast("string").alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text") + 1), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    bits = HASH_BITS + blocks.bit_length()
    width = (1 << bits) // blocks + 1
    texts = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))

    def ask_for(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        part, grams, counts = zip(*ask(block, bits, width))
        return pa.table({"range": pa.array(part, pa.int64()), "block": pa.array([key[0].as_py()] * len(part), pa.int64()),
                         "grams": pa.array(grams, pa.binary()), "counts": pa.array(counts, pa.binary())})

    def answer_all(asked: pa.Table) -> pa.Table:
        counts, n, distinct = answer(asked)
        rest = [0] * (len(counts) - 1)  # the first row stands for the whole range
        return pa.table({"range": asked.column("range"), "block": asked.column("block"), "counts": pa.array(counts, pa.binary()),
                         "n": pa.array([n, *rest], pa.int64()), "distinct": pa.array([distinct, *rest], pa.int64())})

    answers = saved(texts.groupBy("block").applyInArrow(ask_for, "range bigint, block bigint, grams binary, counts binary")
                    .groupBy("range").applyInArrow(answer_all, "range bigint, block bigint, counts binary, n bigint, distinct bigint"), "language-model")
    total, distinct = answers.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    denominator = total + SMOOTHING * (distinct + 1)

    def score(block: pa.Table, answered: pa.Table) -> pa.Table:
        found, first = n_grams(block, bits)
        order = np.argsort(found, axis=None)
        starts = _runs(found.ravel()[order])
        known = np.concatenate([unpacked(c) for c in answered.sort_by("range").column("counts").to_pylist()])
        counts = np.empty(found.size, np.uint64)
        counts[order] = np.repeat(known, np.diff(starts, append=found.size))
        counts = np.where(found > 0, counts.reshape(3, -1), 0)
        steps = weights(counts, denominator)
        scores = [traverse(zip(*(s[a:b].tolist() for s in steps))) for a, b in zip(first[:-1], first[1:])]
        return pa.table({"id": block.column("id"), "held_out": block.column("held_out"), "n_tokens": pa.array(np.diff(first), pa.int64()),
                         "n_known": pa.array(np.add.reduceat(counts[0] > 0, first[:-1], dtype=np.int64)),
                         "base_score": pa.array(np.add.reduceat(steps[2], first[:-1])), "score": pa.array(scores, pa.float64())})

    kind = rows.schema["id"].dataType.simpleString()
    return (texts.groupBy("block").cogroup(answers.select("range", "block", "counts").groupBy("block"))
            .applyInArrow(score, f"id {kind}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double")
            .select(F.col("id").alias(id_column), "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"))
