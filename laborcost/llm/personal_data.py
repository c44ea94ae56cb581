"""Finds personal data in texts with Spark functions alone.

Regular expressions propose spans, validators confirm them (the Luhn check for
card numbers, the mod-97 check for bank account numbers, ranges for address
parts, digit counts for phones), and words just before a span raise its score.

Spark has no function for the positions of all matches, so a text is split at
them: the lengths of the pieces and of the matches between them add up to every
match's position. The patterns give the plain patterns' matches but cannot
backtrack through long runs: quantifiers are possessive, and a match starts only
where a run starts or the match before it ended.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters before a span in which context words count.
CONTEXT = 40
CONTEXT_BONUS = 0.3
# Matches of a text that are walked at once.
BLOCK = 256
SPANS = "array<struct<kind:string,start:int,end:int,value:string,score:double>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod_97(value: Column) -> Column:
    """The account number's remainder, its first four characters moved to the end and A to Z read as 10 to 35."""
    plain = F.translate(value, " ", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    number = lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
    return F.aggregate(F.split(moved, ""), F.lit(0),
                       lambda rest, c: (rest * F.when(number(c) > 9, 100).otherwise(10) + number(c)) % 97)


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


_LOCAL = "[A-Za-z0-9._%+-]"
_PART = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|)"
KINDS = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), 0.7, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda v: v.rlike(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$"), 0.5, "ip|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda v: F.length(_digits(v)).between(12, 19) & F.call_function("luhn_check", _digits(v)), 0.6, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda v: F.length(_digits(v)).between(9, 15), 0.6, "phone|call|tel|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         lambda v: _mod_97(v) == 1, 0.7, "iban|account|bank|transfer"),
)
BASE_KINDS = tuple(k.name for k in KINDS[:4])


def _spans(text: Column, kind: Kind) -> Column:
    """The confirmed matches of one kind, in order."""
    none = F.array().cast(SPANS)
    parts = F.zip_with(F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
                       lambda before, value: F.struct(before.alias("before"), value.alias("value")))

    def walk(done: Column, part: Column) -> Column:
        start, value = done["at"] + F.length(part["before"]), part["value"]
        near = F.lower(F.right(part["before"], F.lit(CONTEXT))).rlike(rf"\b(?:{kind.context})")
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"),
                        value.alias("value"), (F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)).alias("score"))
        return F.struct((start + F.coalesce(F.length(value), F.lit(0))).alias("at"),
                        F.when(value.isNotNull() & kind.confirm(value), F.array_append(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    def walked(parts: Column, at: Column) -> Column:
        return F.aggregate(parts, F.struct(at.alias("at"), none.alias("spans")), walk, lambda done: done["spans"])

    def in_blocks(parts: Column) -> Column:
        """Adding a span copies those before it, so many parts are walked in blocks, about as many as each has parts."""
        size = F.ceil(F.sqrt(F.size(parts))).cast("int")
        ends = F.transform(parts, lambda p: F.length(p["before"]) + F.coalesce(F.length(p["value"]), F.lit(0)))
        before = lambda i: F.aggregate(F.slice(ends, 1, i), F.lit(0), lambda total, n: total + n)
        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(parts) - 1, size), lambda i: walked(F.slice(parts, i + 1, size), before(i))))

    # Each is found once, under a name of its own, however often it is used.
    found = F.transform(F.array(parts), lambda p: F.when(F.size(p) > BLOCK, in_blocks(p)).otherwise(walked(p, F.lit(0))))[0]
    return F.when(text.rlike(kind.pattern), found).otherwise(none)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id and ``spans`` of every row; other columns are left out, so their names cannot clash.

    Spans are sorted by start, then by the order of ``KINDS``. A null or empty
    text has none. Repeated rows each give a row. Positions count characters
    (code points); ends are exclusive.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    order = F.array(*(F.lit(k.name) for k in KINDS))
    placed = F.transform(F.concat(*(_spans(F.col("text"), k) for k in KINDS)), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("place"), s.alias("span")))
    return rows.select(F.col("id").alias(id_column),
                       F.transform(F.array_sort(placed), lambda s: s["span"]).alias("spans"))
