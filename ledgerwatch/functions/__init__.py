"""Column expressions shared by the sources and operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation with ANSI mode on.
"""

from ledgerwatch.functions.numbers import (
    clean_amount,
    finite_decimal,
    strict_amount,
    whole_int32,
)
from ledgerwatch.functions.text import (
    csv_fields,
    drop_trailing_cr,
    field_at,
    is_blank,
    strip_unicode_ws,
    strip_ws,
    tsv_fields,
)
from ledgerwatch.functions.times import parse_bar_time, parse_day_first

__all__ = [
    "clean_amount",
    "csv_fields",
    "drop_trailing_cr",
    "field_at",
    "finite_decimal",
    "is_blank",
    "parse_bar_time",
    "parse_day_first",
    "strict_amount",
    "strip_unicode_ws",
    "strip_ws",
    "tsv_fields",
    "whole_int32",
]
