"""Removes passages of lines that stand elsewhere already.

A passage is a long line, or two or more neighbouring lines. Every two neighbours
are compared with those of all texts, so a shared passage is found from its first
line to its last whatever stands around it. Of equal passages the first by id stays
and the others are removed. Blank lines between two lines go with them and are not
compared. Single short lines are never removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborcost.llm.marks import split_by_marks
from laborcost.llm.words import slices
from laborcost.sources.storage import saved

# A line of so many words is a passage in itself.
LONG_LINE = 20


def digest(line: str) -> bytes:
    return hashlib.blake2b(line.encode(), digest_size=8).digest()


def passages(text: str) -> list[tuple[bytes, int, int]]:
    """Key, first line and end of every long line and every two neighbouring lines; a key is made of its lines' digests."""
    found, last, before = [], b"", 0
    for i, line in enumerate(text.split("\n")):
        if line and not line.isspace():
            own = digest(line)
            if last:
                found.append((last + own, before, i + 1))
            if len(line.split(None, LONG_LINE - 1)) == LONG_LINE:
                found.append((own, i, i + 1))
            last, before = own, i
    return found


def row_key(id_column: Column, text: Column) -> Column:
    """Names a row by its id and text; rows equal in both are treated alike."""
    return F.md5(F.concat_ws(":", F.coalesce(id_column.cast("string"), F.lit("")), F.coalesce(text, F.lit(""))))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` with its columns, its text without repeated passages, under
    ``doc``, and with ``n_lines`` and ``n_removed`` (lines).

    A null text stays null and has no lines. Within one text later repeats go, too.
    Rows equal in id and text keep the same lines. A null id counts as the last.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       row_key(F.col(id_column), F.col(text_column)).alias("row")).where("text is not null")
    kind = rows.schema["id"].dataType.simpleString()

    def place_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [(key, at, start, end) for at, text in enumerate(part.column("text").to_pylist()) for key, start, end in passages(text)]
                key, at, start, end = (pa.array(c, t) for c, t in zip(list(zip(*found)) or [[]] * 4, (pa.binary(), pa.int64(), pa.int32(), pa.int32())))
                yield pa.RecordBatch.from_arrays([key, part.column("id").take(at), part.column("row").take(at), start, end],
                                                 names=["key", "id", "row", "start", "end"])

    def list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, str] = {}  # of this task's rows: equal lines are passed on once
        for batch in batches:
            for part in slices(batch, "text"):
                found = []
                for text in part.column("text").to_pylist():
                    for line in text.split("\n"):
                        if line and not line.isspace() and seen.get(own := digest(line)) != line:
                            seen.setdefault(own, line)
                            found.append((own, line))
                yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.binary(), pa.string()))], names=["digest", "line"])

    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "row", "start")
    placed = saved(rows.mapInArrow(place_passages, f"key binary, id {kind}, row string, start int, end int"), "line-chunks")
    repeated = saved(placed.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "line-chunks")
    ends = F.array(F.substring("key", 1, 8), F.substring("key", -8, 8))
    # Keys are equal where lines are, unless different lines have one digest: passages with such a digest stay.
    unlike = saved(rows.select("text").mapInArrow(list_lines, "digest binary, line string")
                   .join(repeated.select(F.explode(ends).alias("digest")).distinct(), "digest", "left_semi")
                   .groupBy("digest").agg(F.min("line").alias("least"), F.max("line").alias("most"))
                   .where("least != most").select("digest"), "line-chunks")
    same = repeated
    for end in (0, 1):
        same = same.join(unlike, ends[end] == F.col("digest"), "left_anti")
    cuts = (placed.join(saved(same, "line-chunks"), "key").where(place > F.col("first"))
            .groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts")))

    left = docs.select(F.struct("*").alias("doc"), row_key(F.col(id_column), F.col(text_column)).alias("row"))
    text = F.col("doc").getField(text_column)
    # Cuts may overlap, but later ones never end earlier. What is left are the gaps before them and after the last.
    done = lambda k: F.when(k > 0, F.col("cuts")[k - 1]["end"]).otherwise(0)
    gaps = lambda lines: F.concat(F.flatten(F.transform("cuts", lambda c, k: F.slice(lines, done(k) + 1, F.greatest(c["start"] - done(k), F.lit(0))))),
                                  F.slice(lines, F.element_at("cuts", -1)["end"] + 1, F.size(lines)))
    kept = F.transform(F.array(F.split(text, "\n")), gaps)[0]  # splits the text once, not for every gap
    count = F.aggregate("cuts", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                        lambda a, c: F.struct((a["n"] + c["end"] - F.greatest(c["start"], a["end"])).alias("n"), c["end"].alias("end")))
    removed = F.coalesce(count["n"], F.lit(0))
    cuts = saved(cuts, "line-chunks")
    marked, others = split_by_marks(left, F.col("row"), cuts.select("row"))  # only documents that lose lines move
    both = marked.join(cuts, "row", "left").select("doc", "cuts").unionByName(others.select("doc", F.lit(None).cast(cuts.schema["cuts"].dataType).alias("cuts")))
    return (both
            .select(F.when(F.col("cuts").isNull(), F.col("doc"))
                    .otherwise(F.col("doc").withField(text_column, F.array_join(kept, "\n"))).alias("doc"),
                    F.when(text.isNull(), 0).otherwise(F.size(F.split(text, "\n"))).cast("long").alias("n_lines"), removed.cast("long").alias("n_removed")))
