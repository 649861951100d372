"""Tab-separated price-bar files held as lines: ``src_file, line_no, line``.

Line 1 of each file is its header (``time open high low close volume``).
Fields bind by position. Times come in two layouts, ``yyyy.MM.dd HH:mm`` and
``yyyy-MM-dd HH:mm:ss``; lines whose time fits neither are dropped. Prices
that are not finite decimals, and volumes that are not 32-bit whole numbers,
become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import (
    drop_trailing_cr,
    field_at,
    finite_decimal,
    is_blank,
    parse_bar_time,
    tsv_fields,
    whole_int32,
)
from ledgerwatch.operators.joins import lookup_join

BAR_FIELDS = ["time", "open", "high", "low", "close", "volume"]
HEADER_LINE = 1


def scan_bar_lines(lines: DataFrame, **join_options) -> DataFrame:
    """Typed bars: ``src_file, line_no, time, open, high, low, close, volume``.

    Header lines, later lines equal to the file's header, and blank lines are
    skipped. Repeated data lines stay separate rows. The header of each file is
    attached with the skew-safe lookup join (one small row per file).
    """
    text = drop_trailing_cr("line")
    all_lines = lines.select("src_file", "line_no", text.alias("_text"))
    headers = all_lines.filter(F.col("line_no") == HEADER_LINE).select("src_file", F.col("_text").alias("_header"))
    body = all_lines.filter((F.col("line_no") != HEADER_LINE) & ~is_blank("_text"))
    body = lookup_join(body, headers, ["src_file"], how="left", **join_options)
    body = body.filter(F.col("_header").isNull() | (F.col("_text") != F.col("_header")))
    fields = body.select("src_file", "line_no", tsv_fields("_text").alias("_f"))
    typed = fields.select(
        "src_file",
        "line_no",
        parse_bar_time(field_at("_f", 0)).alias("time"),
        *[finite_decimal(field_at("_f", i)).alias(name) for i, name in enumerate(BAR_FIELDS[1:5], start=1)],
        whole_int32(field_at("_f", 5)).alias("volume"),
    )
    return typed.filter(F.col("time").isNotNull())
