"""Transaction CSV files held as lines: ``src_file, line_no, line``.

Fields bind by position to the seven transaction fields, whatever the header
says. Two readers share the splitting rules:

* the lenient scan keeps every data line as seven texts;
* the strict load accepts a file only if every data line is complete and well
  typed, and returns typed rows of accepted files.

Line 1 of each file is its header; blank lines are skipped; one trailing
carriage return is dropped. Because header and blank lines are recognised
from the line itself and its number, every line is parsed independently -
there is no per-file sequential state, and the work splits freely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import (
    csv_fields,
    drop_trailing_cr,
    field_at,
    is_blank,
    parse_day_first,
    strict_amount,
)
from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.sources.tables import TXN_COLUMNS

_TEXT = "_text"
_FIELDS = "_fields"
HEADER_LINE = 1


def is_data_line(line_no: Column, text: Column) -> Column:
    return (line_no != HEADER_LINE) & ~is_blank(text)


def data_lines(lines: DataFrame, line_no: str = "line_no", open_quotes: bool = False) -> DataFrame:
    """Data lines with their fields split: ``src_file, line_no, _fields``."""
    text = drop_trailing_cr("line")
    return (
        lines.select("src_file", line_no, text.alias(_TEXT))
        .filter(is_data_line(F.col(line_no), F.col(_TEXT)))
        .select("src_file", line_no, csv_fields(_TEXT, open_quotes).alias(_FIELDS))
    )


def scan_csv_lines(lines: DataFrame, line_no: str = "line_no", open_quotes: bool = False) -> DataFrame:
    """Lenient scan: ``src_file, line_no`` and the seven fields as text.

    Missing and empty fields are NULL, further fields are ignored, and a line
    of commas only gives a row of NULLs. Repeated lines stay separate rows.
    """
    rows = data_lines(lines, line_no, open_quotes)
    return rows.select("src_file", line_no, *[field_at(_FIELDS, i).alias(c) for i, c in enumerate(TXN_COLUMNS)])


def typed_lines(lines: DataFrame, line_no: str, every_line: bool = False) -> DataFrame:
    """Strictly typed fields per data line, with ``_valid`` (the line passes
    the strict rules) and ``_is_data``; with ``every_line`` header and blank
    lines are kept too (``_is_data`` false), for per-file counts."""
    text = drop_trailing_cr("line")
    rows = lines.select("src_file", line_no, text.alias(_TEXT)).withColumn(
        "_is_data", is_data_line(F.col(line_no), F.col(_TEXT))
    )
    if not every_line:
        rows = rows.filter(F.col("_is_data"))
    rows = rows.select("src_file", line_no, "_is_data", csv_fields(_TEXT).alias(_FIELDS))
    fields = {c: field_at(_FIELDS, i) for i, c in enumerate(TXN_COLUMNS)}
    typed = rows.select(
        "src_file",
        line_no,
        "_is_data",
        (F.size(_FIELDS) >= len(TXN_COLUMNS)).alias("_complete"),
        parse_day_first(fields["txn_time"]).alias("txn_time"),
        *[fields[c].alias(c) for c in ("txn_id", "account_id")],
        strict_amount(fields["amount"]).alias("amount"),
        *[fields[c].alias(c) for c in ("merchant", "txn_type", "location")],
    )
    valid = F.col("_complete") & F.col("txn_time").isNotNull() & F.col("amount").isNotNull()
    return typed.withColumn("_valid", valid).drop("_complete")


def file_validation(lines: DataFrame, line_no: str = "line_no") -> DataFrame:
    """One row per file: ``src_file, data_lines, accepted, first_bad_line``.

    A data line is valid if it has at least seven fields, a ``dd-MM-yyyy HH:mm``
    time naming a real moment and a finite decimal amount without commas
    (surrounding spaces allowed in both). A file with only a header is
    accepted with 0 data lines. One pass with partial aggregation per file.
    """
    typed = typed_lines(lines, line_no, every_line=True)
    is_data = F.col("_is_data")
    per_file = typed.groupBy("src_file").agg(
        F.count_if(is_data).alias("data_lines"),
        F.min(F.when(is_data & ~F.col("_valid"), F.col(line_no))).alias("first_bad_line"),
    )
    return per_file.select(
        "src_file",
        F.col("data_lines").cast("long").alias("data_lines"),
        F.col("first_bad_line").isNull().alias("accepted"),
        F.col("first_bad_line").cast("long").alias("first_bad_line"),
    )


def strict_rows(lines: DataFrame, line_no: str = "line_no", validation: DataFrame | None = None,
                **join_options) -> DataFrame:
    """Strict load: typed rows (time as ``TIMESTAMP_NTZ``, amount as double,
    other fields as text with empty as NULL) of accepted files only."""
    if validation is None:
        validation = file_validation(lines, line_no)
    accepted = validation.filter(F.col("accepted")).select("src_file", "data_lines")
    typed = typed_lines(lines, line_no).drop("_valid", "_is_data")
    return lookup_join(typed, accepted, ["src_file"], how="inner", **join_options).drop("data_lines")
