"""Column expressions shared by the jobs. Every function returns a Column and
stays inside Spark's generated code; none is a Python UDF."""

from laborcost.functions.cells import cell_text, parse_suppressed_number, whole_number
from laborcost.functions.checks import checked, fail, require
from laborcost.functions.numbers import (
    clamp_nonnegative,
    decimal_or_null,
    parse_decimal_strict,
    parse_integer_strict,
    ratio,
    round_half_even,
    sum_if_complete,
)
from laborcost.functions.text import clean_label, extract_code, remap_codes, strip_space

__all__ = [
    "cell_text", "parse_suppressed_number", "whole_number", "checked", "fail", "require",
    "clamp_nonnegative", "decimal_or_null", "parse_decimal_strict", "parse_integer_strict", "ratio",
    "round_half_even", "sum_if_complete", "clean_label", "extract_code",
    "remap_codes", "strip_space",
]
