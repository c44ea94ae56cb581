"""Packs documents into training sequences of related texts.

Documents are tokenized and sorted by their weightiest terms, over all partitions,
so that related ones lie side by side wherever they stood; that order is cut into
shards of bounded size, also within a common term. Each shard has a BM25 inverted
index, weighted by the frequencies in all documents; a window starts with a seed
document, whose best unused neighbours fill it. The document that crosses a window's end is cut there, and
its rest seeds the next window, so windows are full. What a task has left at its
end is cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import ctypes
import os
import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcost.llm.words import WHITE_SPACE, find_words, slices, uncollected
from laborcost.sources.storage import saved

WINDOW = 4096
END_TOKEN = 2
SHARD_TOKENS = 1 << 20
# Bytes of text that are encoded at once.
ENCODED_BYTES = 1 << 20
# Documents are sorted by so many of their terms: those with the largest weights.
KEY_TERMS = 3
K1, B = 1.2, 0.75
# The tokenizer's pieces of lower-case ASCII words.
PIECE = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
PIECES = ("start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint")


class WordTokenizer:
    """Encodes texts word by word, remembering each word's ids as packed 32-bit integers.

    The tokenizer drops white space and never joins characters across it, so a
    text's ids are those of its words in order. Words of printable ASCII are cut by the
    tokenizer's own pattern; the steps that would leave a piece as it is are skipped.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.full = Tokenizer.from_file(path)
        self.model = self.full.model
        self.bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.by_hash: dict[int, bytes] = {}
        self.known: dict[str, bytes] = {}

    def _piece(self, text: str) -> bytes:
        """The ids of letters, a digit or symbols that the tokenizer leaves in one piece."""
        ids = self.known.get(text)
        if ids is None:
            plain = text if text.isascii() else self.bytes.pre_tokenize_str(text)[0][0]
            ids = self.known[text] = array("I", [t.id for t in self.model.tokenize(plain)]).tobytes()
        return ids

    def _word(self, text: str) -> bytes:
        if text.isascii() and text.isprintable():
            return self._piece(text) if text.isalpha() else b"".join(map(self._piece, PIECE.findall(text)))
        end = text[-1] if text[-1] in ".," and text[-2:-1].isalpha() else ""
        letters = text[:-1] if end else text
        if letters.isalpha() and letters == letters.lower() and unicodedata.is_normalized("NFC", letters):
            return self._piece(letters) + (self._piece(end) if end else b"")
        return array("I", self.full.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's ids and the end token; null counts as empty."""
        if len(self.by_hash) > 1_000_000:
            self.by_hash.clear()
            self.known.clear()
        words = find_words(texts, WHITE_SPACE)
        coded = pa.array(words.hashes).dictionary_encode()
        hashes, which = coded.dictionary.to_numpy().tolist(), coded.indices.to_numpy()
        ids = list(map(self.by_hash.get, hashes))
        new = [i for i, found in enumerate(ids) if found is None]
        place = np.zeros(len(hashes), np.int64)
        place[which] = np.arange(len(which))
        with uncollected():
            for i, word in zip(new, words.texts(place[new])):
                ids[i] = self.by_hash[hashes[i]] = self._word(word)
        sizes = np.array([len(i) for i in ids], np.int64) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        begins, count = np.cumsum(sizes) - sizes, sizes[which]
        ends = np.cumsum(count)
        stream = flat[np.arange(count.sum()) + np.repeat(begins[which] - ends + count, count)]
        at = np.concatenate([[0], ends])[words.first]
        end = np.array([END_TOKEN], np.uint32)
        out = [np.concatenate([stream[a:b], end]) for a, b in zip(at[:-1], at[1:])]
        for i in np.flatnonzero(pa.compute.match_substring(texts.fill_null(""), "<|")):  # names of special tokens depend on case
            out[i] = np.array([*self.full.encode(texts[i].as_py(), add_special_tokens=False).ids, END_TOKEN], np.uint32)
        return out


def return_memory() -> None:
    """Gives the system back what earlier tasks of this worker have freed; the allocators would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim:
        trim(0)


def to_bytes(ids: np.ndarray) -> bytes:
    """The ids in as few bytes each as the largest needs, 2 or 4, after that number."""
    width = 2 if ids.max() < 1 << 16 else 4
    return bytes([width]) + ids.astype(f"<u{width}").tobytes()


def from_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1)


class Terms:
    """In how many of all documents each token id stands, and what that makes it weigh."""

    def __init__(self, df: np.ndarray, n_docs: int, n_tokens: int):
        self.shared = df > 1
        self.idf = np.log(1 + (n_docs - df + 0.5) / (df + 0.5))
        self.mean_size = n_tokens / max(n_docs, 1)

    def weights(self, term: np.ndarray, tf: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        """The BM25 weights of terms that stand ``tf`` times in documents of these sizes."""
        return self.idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * size / self.mean_size))

    def key(self, ids: np.ndarray) -> list[int]:
        """The document's weightiest terms that other documents have, too; -1 where there are none."""
        term, tf = np.unique(ids, return_counts=True)
        shared = self.shared[term]
        term, tf = term[shared], tf[shared]
        best = term[np.argsort(-self.weights(term, tf, len(ids)), kind="stable")[:KEY_TERMS]].tolist()
        return best + [-1] * (KEY_TERMS - len(best))


class Bm25:
    """An inverted index of the token ids of one shard."""

    def __init__(self, docs: list[np.ndarray], terms: Terms):
        sizes = np.array([len(d) for d in docs])
        owner = np.repeat(np.arange(len(docs), dtype=np.int64), sizes)
        pairs, tf = np.unique(np.concatenate(docs).astype(np.int64) << 32 | owner, return_counts=True)
        term, self.doc = pairs >> 32, pairs & 0xFFFFFFFF
        self.weight = terms.weights(term, tf, sizes[self.doc])
        self.count = np.bincount(term)
        self.begin = np.cumsum(self.count) - self.count
        self.docs = docs
        # Terms of many documents have a row with a weight for each document, which is faster to add up.
        often = self.count * 8 > len(docs)
        self.row = np.where(often, np.cumsum(often) - 1, -1)
        self.rows = np.zeros((np.count_nonzero(often), len(docs)))
        common = often[term]
        self.rows[self.row[term[common]], self.doc[common]] = self.weight[common]

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """The unused documents that share terms with the seed, best first."""
        own = np.unique(self.docs[seed])
        row = self.row[own]
        rare = own[row < 0]
        count = self.count[rare]
        places = np.arange(count.sum()) + np.repeat(self.begin[rare] - np.cumsum(count) + count, count)
        score = np.bincount(self.doc[places], self.weight[places], len(unused)) + self.rows[row[row >= 0]].sum(axis=0)
        score[~unused] = 0
        found = np.flatnonzero(score)
        return found[np.argsort(-score[found], kind="stable")]


def order_by_relation(docs: list[np.ndarray], filled: int, terms: Terms) -> Iterator[int]:
    """The shard's documents in the order in which they fill windows, the first of which holds ``filled`` tokens.

    A seed's neighbours follow it up to the window's end. The document that
    crosses the end is the next seed; without one, the next unused document is.
    """
    index, unused, scan, seed = Bm25(docs, terms), np.ones(len(docs), bool), 0, None
    while True:
        if seed is None:
            while scan < len(docs) and not unused[scan]:
                scan += 1
            if scan == len(docs):
                return
            seed = scan
            unused[seed] = False
            filled += len(docs[seed])
            yield seed
        end = (filled // WINDOW + 1) * WINDOW
        for near in index.neighbours(seed, unused):
            unused[near] = False
            filled += len(docs[near])
            yield int(near)
            if filled >= end:
                seed = int(near) if filled % WINDOW else None
                break
        else:
            seed = None


def _terms(coded: DataFrame) -> Terms:
    """Counts of all documents; one number for each token id reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df, docs, tokens = np.zeros(1, np.int64), 0, 0
        for batch in batches:
            for ids in map(from_bytes, batch.column("ids").to_pylist()):
                own = np.unique(ids)
                if own[-1] >= len(df):
                    df = np.pad(df, (0, int(own[-1]) + 1 - len(df)))
                df[own] += 1
                docs, tokens = docs + 1, tokens + len(ids)
        term = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[-2, -1], term])), pa.array(np.concatenate([[docs, tokens], df[term]]))], names=["term", "n"])

    rows = coded.select("ids").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = dict(zip(rows.column("term").to_pylist(), rows.column("n").to_pylist()))
    n_docs, n_tokens = found.pop(-2, 0), found.pop(-1, 0)
    df = np.zeros(max(found, default=0) + 1, np.int64)
    df[list(found)] = list(found.values())
    return Terms(df, n_docs, n_tokens)


def _by_terms(coded: DataFrame, terms: Terms) -> DataFrame:
    """``id, ids`` in the order of the documents' weightiest terms, dealt out in ranges of about equal size."""
    names = [f"term{i}" for i in range(KEY_TERMS)]

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 32  # parts documents with the same terms
        for batch in batches:
            keys = np.array([terms.key(from_bytes(ids)) for ids in batch.column("ids").to_pylist()], np.int64).reshape(-1, KEY_TERMS)
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(k) for k in keys.T.copy()), pa.array(np.arange(place, place + len(batch)))],
                                             names=["id", "ids", *names, "place"])
            place += len(batch)

    kind = coded.schema["id"].dataType.simpleString()
    keyed = saved(coded.mapInArrow(key, f"id {kind}, ids binary, {', '.join(f'{n} bigint' for n in names)}, place bigint"), "packing")
    return keyed.repartitionByRange(*names, "place").sortWithinPartitions(*names, "place").select("id", "ids")


def pack(docs: DataFrame, tokenizer: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``WINDOW`` tokens.

    ``start`` and ``length`` place the piece in its document's ids, ``sequence_id``
    and ``offset`` in a sequence. Every row gives pieces, repeated rows their own; a
    null or empty text is its end token. ``tokenizer`` is the path of the tokenizer's
    file, by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        words = WordTokenizer(path)
        for batch in batches:
            for part in slices(batch, "text", ENCODED_BYTES):
                ids = [to_bytes(i) for i in words.encode(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(ids, pa.binary())], names=["id", "ids"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    coded = saved(rows.mapInArrow(encode, f"id {kind}, ids binary"), "packing")
    terms = _terms(coded)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        sequence, filled = TaskContext.get().partitionId() << 32, 0
        held, rows, tokens = [], [], 0  # the open window's pieces; the shard's documents
        names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

        def emit(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces)) or [[]] * 7
            return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *(pa.array(c, pa.int64()) for c in columns[1:])], names=names)

        def placed(pieces: list[tuple], sizes: list[int], sequence: int) -> Iterator[tuple]:
            """The pieces (id, ids, start, end), cut to fill sequences of these sizes."""
            sizes, offset = list(sizes), 0
            for name, ids, start, end in pieces:
                while start < end:
                    size = min(end - start, sizes[0] - offset)
                    yield name, start, size, zlib.crc32(ids[start:start + size].astype("<u4").tobytes()), len(ids), sequence, offset
                    start, offset = start + size, offset + size
                    if offset == sizes[0]:
                        sizes.pop(0)
                        sequence, offset = sequence + 1, 0

        def shard() -> Iterator[pa.RecordBatch]:
            nonlocal held, filled, sequence
            out = []
            for i in order_by_relation([ids for _, ids in rows], filled, terms):
                name, ids = rows[i]
                full = (filled + len(ids)) // WINDOW
                if full:
                    rest = (filled + len(ids)) % WINDOW
                    out += placed([*held, (name, ids, 0, len(ids) - rest)], [WINDOW] * full, sequence)
                    sequence, filled = sequence + full, rest
                    held = [(name, ids, len(ids) - rest, len(ids))] if rest else []
                else:
                    held.append((name, ids, 0, len(ids)))
                    filled += len(ids)
            yield emit(out)

        kind = None
        for batch in batches:
            kind = batch.schema.field("id").type
            for name, packed in zip(batch.column("id").to_pylist(), batch.column("ids").to_pylist()):
                ids = from_bytes(packed)
                rows.append((name, ids))
                tokens += len(ids)
                if tokens >= SHARD_TOKENS:
                    yield from shard()
                    rows, tokens = [], 0
        if rows:
            yield from shard()
        if held:
            sizes = [1 << k for k in reversed(range(WINDOW.bit_length())) if filled >> k & 1]
            yield emit(list(placed(held, sizes, sequence)))

    return _by_terms(coded, terms).mapInArrow(run, f"id {kind}, {PIECES}").withColumnRenamed("id", id_column)
