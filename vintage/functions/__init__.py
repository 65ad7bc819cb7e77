"""Column expressions shared by the operators. All are built-in Spark expressions, so they
stay inside whole-stage code generation and never call into Python."""

from vintage.functions.numeric import exact_sum, is_finite, sum_from_parts, sum_parts
from vintage.functions.text import (
    clean_text,
    clean_upper,
    parse_double,
    parse_int,
    slug,
    strict_int,
    year_of,
)

__all__ = [
    "clean_text",
    "clean_upper",
    "parse_double",
    "parse_int",
    "slug",
    "strict_int",
    "year_of",
    "exact_sum",
    "sum_from_parts",
    "sum_parts",
    "is_finite",
]
