"""Delimited files on storage: reading them as numbered lines, and the CSV sink.

``read_lines`` turns any set of text files into ``src_file, line_no, line``
rows - the same shape as the line tables the scanners take - so a folder of
exported CSV or TSV files goes through exactly the same lenient and strict
rules. Files are split across tasks as usual; line numbers are rebuilt from
each split's position in its file, with no pass over a whole file in one
task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import lookup_join


def read_lines(spark: SparkSession, path: str | list[str], any_line_end: bool = False) -> DataFrame:
    """Read text files as ``src_file, line_no, line`` (1-based line numbers).

    Lines end at ``\\n`` only, so a carriage return before it stays in the
    line for the scanners to handle. With ``any_line_end`` a carriage return,
    alone or before ``\\n``, ends a line too. Folders are read with all below them.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    raw = (
        (reader if any_line_end else reader.option("lineSep", "\n")).text(path)
        .select(
            F.input_file_name().alias("src_file"),
            F.input_file_block_start().alias("_block"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").alias("line"),
        )
    )
    # Ids are consecutive within a task, and a task reads each split of a file
    # in order, so a line's place in its split is its id minus the split's first id.
    splits = raw.groupBy("src_file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("src_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    # One small row per file split: broadcast once its size is known, so the
    # lines themselves are never shuffled.
    joined = lookup_join(raw, splits.select("src_file", "_block", "_first", "_offset", "_lines"),
                         ["src_file", "_block"]).drop("_lines")
    return joined.select(
        "src_file", (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("long").alias("line_no"), "line"
    )


def read_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files below ``folder``, with ``src_file`` as the path within it and any line end."""
    root = re.sub(r"^\w+:(//[^/]*)?", "", folder).rstrip("/") + "/"
    # File names arrive percent-encoded; a plus sign is itself there.
    name = F.url_decode(F.replace(F.col("src_file"), F.lit("+"), F.lit("%2B")))
    return read_lines(spark, folder, any_line_end=True).withColumn(
        "src_file", F.substring(name, F.instr(name, F.lit(root)) + len(root), F.length(name)))


# Text is written as given (no trimming) with RFC 4180 quoting: a quote
# inside a quoted field is doubled.
CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Write ``df`` as comma-separated part files, replacing the folder.

    Array columns are joined with ',' first, since CSV has no array type.
    """
    out = df
    for field in df.schema.fields:
        if field.dataType.typeName() == "array":
            out = out.withColumn(field.name, F.array_join(field.name, ","))
    out.write.mode("overwrite").options(**CSV_OPTIONS).option("header", header).csv(path)


def read_csv(spark: SparkSession, path: str, schema, header: bool = False) -> DataFrame:
    """Read CSV files written by :func:`write_csv` back with a known schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("header", header).csv(path)
