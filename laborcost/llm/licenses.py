"""Finds licences in texts by matching templates with markup.

In a template ``[[...]]`` is an optional region and ``{{n}}`` stands for one to
``n`` words of any kind; all other words are mandatory. A template is compiled
into an automaton over words, which accepts a passage only if every mandatory
word stands where it must.

The templates of whole licences are the files of ``license_texts``, each named by its
label and version. A text with changed conditions is none of them. Notices only say
which licence applies.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcost.llm.words import NOT_ALPHANUMERIC, find_words, slices

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Phrases that name a licence.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

NOTICES = {
    "mit": ["released under the [[terms of the]] MIT license", "licensed under the [[terms of the]] MIT license"],
    "apache": ["licensed under the Apache license, version 2.0"],
    "gpl": ["licensed under the GNU general public license, version {{1}}",
            """is free software: you can redistribute it and/or modify it under the terms of the GNU
            general public license as published by the free software foundation"""],
    "lgpl": ["licensed under the GNU lesser general public license, version {{1}}",
             """is free software: you can redistribute it and/or modify it under the terms of the GNU
             lesser general public license as published by the free software foundation"""],
    "mpl": ["subject to the terms of the Mozilla public license, v. 2.0", "licensed under the Mozilla public license, version 2.0"],
    "cc-by": ["licensed under CC BY {{1}}.0", "licensed under [[a]] [[the]] creative commons attribution {{1}}.0"],
    "cc-by-sa": ["licensed under CC BY-SA {{1}}.0", "licensed under [[a]] [[the]] creative commons attribution-sharealike {{1}}.0"],
    "cc-by-nc": ["licensed under CC BY-NC {{1}}.0", "licensed under [[a]] [[the]] creative commons attribution-noncommercial {{1}}.0"],
}


class Template:
    """An automaton over words: ``arcs[state]`` maps a word to the next state, under None for any word;
    ``skips[state]`` are states reached without a word."""

    def __init__(self, markup: str):
        self.arcs: list[dict[bytes | None, int]] = [{}]
        self.skips: list[set[int]] = [set()]
        self.words: set[bytes] = set()
        opened: list[int] = []
        for part in re.split(r"(\[\[|\]\]|\{\{\d+\}\})", markup):
            if part == "[[":
                opened.append(len(self.arcs) - 1)
            elif part == "]]":
                self.skips[opened.pop()].add(len(self.arcs) - 1)
            elif part.startswith("{{"):
                steps = [self._step(None) for _ in range(int(part[2:-2]))]
                for state in steps:
                    self.skips[state].add(steps[-1])
            else:
                for word in WORD.findall(part.lower().encode()):
                    self._step(word)
                    if not opened:
                        self.words.add(word)

    def _step(self, word: bytes | None) -> int:
        self.arcs[-1][word] = len(self.arcs)
        self.arcs.append({})
        self.skips.append(set())
        return len(self.arcs) - 1

    def _reach(self, states: set[int]) -> set[int]:
        waiting, found = list(states), set(states)
        while waiting:
            new = self.skips[waiting.pop()] - found
            found |= new
            waiting += new
        return found

    def starts(self) -> set[bytes]:
        """Words that an accepted passage can begin with."""
        return {w for s in self._reach({0}) for w in self.arcs[s] if w is not None}

    def accepts(self, words: list[bytes], at: int) -> bool:
        """Whether a passage that begins at word ``at`` is accepted."""
        states, end = self._reach({0}), len(self.arcs) - 1
        while states and end not in states and at < len(words):
            nexts = (self.arcs[s].get(k) for s in states for k in (words[at], None))
            states = self._reach({s for s in nexts if s is not None})
            at += 1
        return end in states


def license_texts() -> list[tuple[str, str]]:
    """Label and template of every whole licence."""
    files = [f for f in resources.files(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
    return [(re.sub(r"(-\d+)?\.txt$", "", f.name), f.read_text("utf-8")) for f in sorted(files, key=lambda f: f.name)]


@functools.cache
def compiled(templates: tuple[tuple[str, str], ...]) -> list[tuple[str, Template]]:
    return [(label, Template(markup)) for label, markup in templates]


_NOTICES = tuple((label, n) for label, notices in NOTICES.items() for n in notices)
_PHRASES = [(label, [w.encode() for w in p.split()]) for label, p in PHRASES.items()]
# Every template and phrase has one of these words.
_SIGNS = re.compile(rb"licen[sc]e|permission|redistribution")


def scan(text: bytes, texts: tuple[tuple[str, str], ...]) -> tuple[list[tuple[str, int]], list[str], list[str]]:
    """Label and first word of every phrase, and the labels of the whole licences and of the notices in a lower-cased text."""
    if not _SIGNS.search(text):
        return [], [], []
    words = WORD.findall(text)
    places: dict[bytes, list[int]] = {}
    for i, word in enumerate(words):
        places.setdefault(word, []).append(i)
    phrases = [(label, i) for label, p in _PHRASES for i in places.get(p[0], ()) if words[i:i + len(p)] == p]

    def accepted(templates: tuple[tuple[str, str], ...]) -> list[str]:
        return sorted({label for label, t in compiled(templates) if t.words <= places.keys()
                       and any(t.accepts(words, i) for w in t.starts() for i in places.get(w, ()))})
    return phrases, accepted(texts), accepted(_NOTICES)


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, ``n_words``, ``phrases`` (label, first word from 0), ``licenses`` (labels of licences that stand
    there whole) and ``notices`` (labels of licences that are said to apply) of every row.

    Words are runs of letters, digits and characters beyond ASCII; A to Z are
    lower-cased. A null or empty text has none. Repeated rows each give a row, an empty table none.
    """
    texts = tuple(license_texts())  # read here, since tasks may have the package without its files

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrase = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), NOT_ALPHANUMERIC)
                found = [scan((t or "").encode().lower(), texts) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(words.counts),
                     pa.array([[{"label": a, "word": i} for a, i in p] for p, *_ in found], phrase),
                     *(pa.array([f[k] for f in found], pa.list_(pa.string())) for k in (1, 2))],
                    names=["id", "n_words", "phrases", "licenses", "notices"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(find, f"id {kind}, n_words bigint, phrases array<struct<label:string,word:bigint>>, licenses array<string>, notices array<string>")
            .withColumnRenamed("id", id_column))
