"""Finds credentials in texts, linking their parts.

Three patterns are trusted on their own: an assignment to a secret's name, an
access key id and a long hexadecimal string. Other parts are weak: an account
name, a random-looking string or the address of a service says little alone.
They are reported only when a complementary part lies in the same scope: a secret
for an account or an address, and one of those for a secret. An interval join finds
it: both sides are sorted by position, and a part is linked if an interval of the
other side comes within ``SCOPE`` characters of it.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters between two parts that still belong together.
SCOPE = 300

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "account", "random", "endpoint")
BASE_KINDS = KINDS[:3]

# Weak parts: the role each plays, and its pattern.
WEAK = {
    "account": ("id", re.compile(r"""(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}+""", re.A)),
    "random": ("secret", re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[a-z+/_-]*+[A-Z0-9])[A-Za-z0-9+/_-]{20,}+={0,2}")),
    "endpoint": ("endpoint", re.compile(r"""[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]++""")),
}
ROLES = {"assign": "secret", "access": "id", "hex": "secret"} | {kind: role for kind, (role, _) in WEAK.items()}

SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))


def _random_looking(value: str) -> bool:
    """Mixes upper case, lower case and digits, as generated keys do and words do not."""
    return any(c.isupper() for c in value) and any(c.islower() for c in value) and sum(c.isdigit() for c in value) >= 3


def _linked(weak: list[tuple], parts: list[tuple]) -> list[tuple]:
    """The weak spans that have a complementary part within the scope."""
    found = []
    is_secret = lambda kind: ROLES[kind] == "secret"
    for secret in {is_secret(kind) for kind, *_ in weak}:
        others = sorted((start, end) for kind, start, end, _ in parts if is_secret(kind) != secret)
        starts, reach = [s for s, _ in others], list(accumulate((e for _, e in others), max))
        for span in (w for w in weak if is_secret(w[0]) == secret):
            near = bisect_right(starts, span[2] + SCOPE)
            if near and reach[near - 1] >= span[1] - SCOPE:
                found.append(span)
    return found


def credential_spans(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, value)`` of every credential, by start and then kind."""
    spans = [("assign", *m.span(), m[0]) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    spans += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    weak = [(kind, *m.span(), m[0]) for kind, (_, pattern) in WEAK.items() for m in pattern.finditer(text)
            if kind != "random" or _random_looking(m[0])]
    if weak:
        taken = sorted((start, end) for _, start, end, _ in spans)
        starts, reach = [s for s, _ in taken], list(accumulate((e for _, e in taken), max))
        free = lambda w: not (n := bisect_right(starts, w[2] - 1)) or reach[n - 1] <= w[1]
        weak = [w for w in weak if free(w)]
        spans += _linked(weak, spans + weak)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_credentials(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id and ``spans`` of every row; other columns are left out, so their names cannot clash.

    A null or empty text has no spans. Repeated rows each give a row. Positions
    count characters (code points); ends are exclusive.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "value"), s)) for s in credential_spans(t.as_py() or "")]
                     for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _ARROW_SPANS)], names=["id", "spans"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return (rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, spans {SPANS}")
            .withColumnRenamed("id", id_column))
