"""Gapless positions of rows in a sorted order, without sorting in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.session import materialize


def with_position(rows: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Append each row's place, from 0, in ascending ``order``.

    Rows are dealt out by range and numbered in their partition; a small table
    with one row per partition then shifts the numbers. The sorted rows are
    written once, so the numbers stay the same whatever is lost later.
    """
    rows = materialize(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__row", F.monotonically_increasing_id()))
    part = F.shiftright("__row", 33)
    counts = rows.groupBy(part.alias("__part")).agg(F.count("__row").alias("__rows"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("__part", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))
    row_in_part = F.col("__row").bitwiseAND((1 << 33) - 1)
    return (
        rows.withColumn("__part", part).join(F.broadcast(counts), "__part")
        .withColumn(name, row_in_part + F.col("__before")).drop("__row", "__part", "__before"))
