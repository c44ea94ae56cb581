"""Writes web pages to WARC archives with an index, and reads records back by byte range.

Every task writes one archive, each record compressed on its own, and returns an
index row per record: file, offset, length, URL and digest. Selected records are
then read by sorted ranges, close ones in one request. A payload that repeats is
stored once; later records revisit it.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcost.sources.storage import run_folder, saved

# Payloads below this size are stored each time.
LEAST_REVISITED = 100
# Ranges this close are read at once, up to so many bytes.
GAP, MOST_READ = 1 << 16, 1 << 23
# Records of one archive are read by several tasks, each so many bytes of it.
STRIPE = 1 << 26
DATE = "1970-01-01T00:00:00Z"
INDEX = "file string, offset bigint, length bigint, url string, digest string, type string"


def record(page: str, url: str | None, payload: bytes, digest: str, original: str | None) -> bytes:
    """A response record, or one that revisits page ``original``: it ends after the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if original is None else b"")
    head = {"WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": f"<urn:page:{page}>", "WARC-Date": DATE,
            "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~-._")
    if original is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<urn:page:{original}>"
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(raw: bytes) -> tuple[dict[str, str], int, bytes]:
    """A record's header, its payload's full size and the payload (empty in a revisit)."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Writes a record for every row under ``folder``, and returns the saved index.

    Of equal payloads from ``LEAST_REVISITED`` bytes on, the row with the smallest
    id holds the response (of rows equal in id, one). A null payload is empty, a null
    id comes last, a null URL is left out. ``pages`` must give the same rows in the
    same order when read again, as a table does.
    """
    rows = pages.select(F.col(id_column).cast("string").alias("page"), F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                        F.coalesce(F.col(html_column), F.lit("")).alias("html"), F.monotonically_increasing_id().alias("row"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "row", "page")
    firsts = saved(rows.where(F.octet_length("html") >= LEAST_REVISITED).groupBy("digest")
                   .agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "archives")
    typed = rows.join(firsts, "digest", "left").select(
        "page", "url", "html", "digest", F.when(F.col("row") != F.col("first.row"), F.coalesce("first.page", F.lit(""))).alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)
        store.create_dir(path)
        # A name of its own for each attempt: the index knows only the files of attempts that ended well.
        file, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{file}", compression=None) as out:
            for batch in batches:
                index = []
                for page, url, html, digest, original in zip(*(c.to_pylist() for c in batch.columns)):
                    raw = gzip.compress(record(page or "", url, html.encode(), digest, original), 3, mtime=0)
                    out.write(raw)
                    index.append((file, offset, len(raw), url, digest, "response" if original is None else "revisit"))
                    offset += len(raw)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()))],
                                                 names=["file", "offset", "length", "url", "digest", "type"]) if index else pa.RecordBatch.from_pylist([], pa.schema(
                    [("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()), ("digest", pa.string()), ("type", pa.string())]))

    return saved(typed.mapInArrow(write, INDEX), "archives")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Reads the records of the rows of ``index``: ``page``, ``payload_bytes``, ``digest``, ``type``,
    ``original`` (the page that a revisit refers to) and ``payload`` (null in a revisit).

    A payload whose digest is not the record's fails the job.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)

        def fetch(run: list[tuple[str, int, int]]) -> pa.RecordBatch:
            start, found = run[0][1], []
            with store.open_input_file(f"{path}/{run[0][0]}") as file:
                raw = file.read_at(max(o + n for _, o, n in run) - start, start)
            for _, offset, length in run:
                fields, size, payload = parse(gzip.decompress(raw[offset - start:offset - start + length]))
                digest, response = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"] == "response"
                if response and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record at {offset} of {run[0][0]}")
                name = lambda key: fields[key].removeprefix("<urn:page:").removesuffix(">") or None if key in fields else None
                found.append((name("WARC-Record-ID"), size, digest, fields["WARC-Type"], name("WARC-Refers-To"), payload.decode() if response else None))
            kinds = (pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)],
                                              names=["page", "payload_bytes", "digest", "type", "original", "payload"])

        run: list[tuple[str, int, int]] = []
        for batch in batches:
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if run and (file != run[0][0] or offset > run[-1][1] + run[-1][2] + GAP or offset + length - run[0][1] > MOST_READ):
                    yield fetch(run)
                    run = []
                run.append((file, offset, length))
        if run:
            yield fetch(run)

    # The index is small beside the archives: the number of tasks follows the bytes to read, not its own size.
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // STRIPE
    ranges = (index.select("file", "offset", "length").repartition(max(tasks, index.sparkSession.sparkContext.defaultParallelism), "file", F.floor(F.col("offset") / STRIPE))
              .sortWithinPartitions("file", "offset"))
    return ranges.mapInArrow(read, "page string, payload_bytes bigint, digest string, type string, original string, payload string")


def archive_folder(spark) -> str:
    """A new folder for archives that all executors reach."""
    return run_folder(spark, "archives")
