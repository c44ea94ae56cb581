"""Words of whole Arrow columns of text, found and hashed with numpy.

Separators and letter case are ASCII matters in every operator here, so words
are cut on the UTF-8 bytes: a byte above 0x7F never separates words. A word's
hash is a polynomial over its scrambled bytes, the same in every process.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BYTES = np.arange(256)
WHITE_SPACE = (BYTES == 0x20) | ((BYTES >= 0x09) & (BYTES <= 0x0D))
# Everything in ASCII but digits and lower-case letters; texts are lower-cased first.
NOT_ALPHANUMERIC = (BYTES < 0x80) & ~((BYTES >= 0x30) & (BYTES <= 0x39)) & ~((BYTES >= 0x61) & (BYTES <= 0x7A))
LOWER = np.where((BYTES >= 0x41) & (BYTES <= 0x5A), BYTES + 32, BYTES).astype(np.uint8)
AS_IS = BYTES.astype(np.uint8)

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def scrambled(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values that spreads every input bit (the splitmix64 finalizer)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = scrambled((BYTES + 1).astype(np.uint64) * _FACTOR)


@contextmanager
def uncollected() -> Iterator[None]:
    """For loops that make many small objects and no cycles: the garbage collector would walk all of them again and again."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


@dataclass
class Words:
    """Words of several texts; ``first[i]:first[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self, chosen: np.ndarray) -> list[str]:
        """The words at these places; white space must be among the separators."""
        starts, sizes = self.starts[chosen], self.ends[chosen] - self.starts[chosen]
        gaps = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(gaps)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        joined = np.full(len(gaps) + len(sizes), 0x20, np.uint8)
        joined[np.arange(len(gaps)) + gaps] = self.data[at + np.repeat(starts, sizes)]
        return joined.tobytes().decode().split(" ")[:-1]


def slices(batch: pa.RecordBatch, column: str, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about ``most`` bytes of text (one longer text stands alone)."""
    sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0))
    block, start = np.cumsum(sizes) // most, 0
    for end in [*(np.flatnonzero(np.diff(block)) + 1), len(sizes)]:
        if end > start:
            yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: empty) and where each begins, with the total at the end."""
    texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def find_words(texts: pa.Array, separators: np.ndarray, case: np.ndarray = LOWER) -> Words:
    """Maximal runs of bytes that are not separators, after mapping bytes by ``case``."""
    data, at = text_bytes(texts)
    data = case[data]
    inside = ~separators[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(hash_runs(data[inside], ends - starts), starts, ends, np.searchsorted(starts, at), data)


def hash_runs(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each run of bytes; the runs of these lengths lie end to end in ``data``."""
    if not len(lengths):
        return np.zeros(0, np.uint64)
    begins = np.cumsum(lengths) - lengths
    powers = np.full(int(lengths.max()), _FACTOR)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    place = np.arange(len(data)) - np.repeat(begins, lengths)
    return scrambled(np.add.reduceat(_BYTE_CODES[data] * powers[place], begins))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` words in a row and the text of each; a text with
    fewer words, but not none, has one hash of all its words."""
    n, last = len(words.hashes), np.repeat(words.first[1:], words.counts)
    place = np.arange(n)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        word = words.hashes[np.minimum(place + k, max(n - 1, 0))]
        total = total * _FACTOR + np.where(place + k < last, word, np.uint64(0))
    whole = (place + size <= last) | (place == np.repeat(words.first[:-1], words.counts))
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    return scrambled(total[whole]), text[whole]
