"""CSV records whose quoted fields may run over several lines.

Whether a line starts inside a quoted field depends on all lines before it.
Each line alone tells how it ends if it starts outside and if it starts inside
such a field. These outcomes are chained in blocks of lines, and then over the
blocks of a file, so a large file is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.operators.series import last_known
from ledgerwatch.session import materialize

BLOCK_LINES = 100_000

# A line, a comma before it, whose last field has an opening quote and no closing one.
_OPEN_END = r'^(?:,(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|(?=,)))*+,"(?:[^"]++|"")*+\z'


def _ends_open(text: Column, starts_open: bool) -> Column:
    return F.concat(F.lit(',"' if starts_open else ","), text).rlike(_OPEN_END).cast("int")


def _state(fixed: Column, flips: Column, start: Column) -> Column:
    """1 inside a quoted field: the last outcome that did not depend on the start, then the changes since."""
    return F.coalesce(fixed, start).bitwiseXOR(flips)


def with_first_line(broken: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Append ``_first``, the number of the line on which each line's record starts.

    It is searched in blocks of lines, so a file full of broken records is spread over many tasks.
    """
    starts = broken.withColumn("_start_line", F.when(F.col("_starts"), F.col("line_no")))
    return last_known(starts, "_start_line", ["src_file"], "line_no", F.floor(F.col("line_no") / block_lines), "_first").drop("_start_line")


def join_broken_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Turn lines (``src_file, line_no, line``) into records of the same columns.

    A record has the number of its first line, and its line breaks are line
    feeds. One whose quote never closes is a single ``"``, which no strict
    reader accepts; if that is the header, it counts as line 2.
    """
    outside, inside = _ends_open(F.col("line"), False), _ends_open(F.col("line"), True)
    rows = lines.select("src_file", "line_no", "line", F.floor(F.col("line_no") / block_lines).alias("_block"), outside.alias("_out"), inside.alias("_in"))
    in_block = Window.partitionBy("src_file", "_block").orderBy("line_no")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_flips", F.sum(F.when(F.col("_out") > F.col("_in"), 1).otherwise(0)).over(in_block) % 2)
    rows = rows.withColumn("_fixed", F.when(F.col("_out") == F.col("_in"), F.col("_out").bitwiseXOR(F.col("_flips").cast("int"))))
    rows = rows.withColumns({
        "_fixed_before": F.last("_fixed", True).over(before), "_flips_before": F.coalesce(F.last("_flips").over(before), F.lit(0)).cast("int")})

    # One row per block: how it changes the state, chained over the blocks of a file.
    blocks = rows.groupBy("src_file", "_block").agg(
        F.max_by("_fixed", F.when(F.col("_fixed").isNotNull(), F.col("line_no"))).alias("_fixed"),
        F.max_by("_flips", "line_no").cast("int").alias("_flips"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("src_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_total", F.coalesce(F.sum("_flips").over(earlier), F.lit(0)).cast("int") % 2)
    settled = F.when(F.col("_fixed").isNotNull(), F.col("_fixed").bitwiseXOR(F.col("_flips")).bitwiseXOR((F.col("_total") + F.col("_flips")) % 2))
    blocks = blocks.withColumn("_settled", settled)
    blocks = blocks.withColumn("_start", _state(F.last("_settled", True).over(earlier), F.col("_total"), F.lit(0)))
    rows = lookup_join(rows, blocks.select("src_file", "_block", "_start", "_lines"), ["src_file", "_block"])

    starts = _state(F.col("_fixed_before"), F.col("_flips_before"), F.col("_start")) == 0
    ends_open = F.when(starts, F.col("_out")).otherwise(F.col("_in")) == 1
    rows = materialize(rows.select("src_file", "line_no", "line", starts.alias("_starts"), ends_open.alias("_open")))
    whole = rows.filter("_starts and not _open").select("src_file", "line_no", "line")

    # What follows a quote that never closes may be most of a file, so it is never gathered.
    tails = rows.groupBy("src_file").agg(
        F.max_by("_open", "line_no").alias("_never_closed"), F.max(F.when(F.col("_starts"), F.col("line_no"))).alias("_tail")).filter("_never_closed")
    never_closed = tails.select("src_file", F.greatest("_tail", F.lit(2)).alias("line_no"), F.lit('"').alias("line"))

    # Only lines of broken records are left; each finds its first line.
    broken = rows.filter("_open or not _starts").join(tails, "src_file", "left").filter("_tail is null or line_no < _tail")
    broken = with_first_line(broken, block_lines)
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts")
    joined = broken.groupBy("src_file", "_first").agg(parts).select(
        "src_file", F.col("_first").alias("line_no"), F.array_join("_parts.line", "\n").alias("line"))
    return whole.unionByName(joined).unionByName(never_closed)
