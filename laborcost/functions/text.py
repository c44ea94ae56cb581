"""String expressions: code extraction, label cleaning and code remapping."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from laborcost.schemas import SECTOR_RANGES

# An industry code inside a label key: digits, an optional hyphen, digits.
CODE_PATTERN = r"[0-9]+-?[0-9]+"


def strip_space(c: Column) -> Column:
    """Removes surrounding white space of any Unicode kind (``trim`` only removes spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def extract_code(key: Column) -> Column:
    """First run of digits (at least two, a hyphen allowed between) in ``key``, else null."""
    return F.regexp_substr(key, F.lit(CODE_PATTERN))


def clean_label(desc: Column) -> Column:
    """Removes every literal ``" (A,Q)"`` from an industry description; nothing is trimmed."""
    return F.replace(desc, F.lit(" (A,Q)"), F.lit(""))


def remap_codes(code: Column, mapping: dict[str, str] | None = None) -> Column:
    """Maps account codes to the survey's sector ranges; other codes pass through."""
    mapping = SECTOR_RANGES if mapping is None else mapping
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), code), code)
