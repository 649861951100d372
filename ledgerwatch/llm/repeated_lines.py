"""Deletion of repeated runs of lines, by prefix doubling over line ids.

A line goes if it lies in a run of lines that occurred earlier and has enough
words as a whole, however many lines the run has. It is enough to look at the
shortest runs with enough words, from each line onward and up to each line: a
longer run is covered by those inside it, and each of them occurred earlier as
well. All places of one content are among these runs, as their ends follow from
the content alone.

A corpus is a sequence of line ids per document. Prefix doubling names the
places where a run of 1, 2, 4, 8 ... lines starts: a run of twice the length is
known by the pair of names of its halves, and a run of any length by the names
of the two overlapping runs at its ends. Only places whose run occurs at another
place too go on to the next length, up to that of the longest run looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.session import materialize
from ledgerwatch.sources.tables import read_table

LEAST_WORDS = 20
#: Places that one task reads in a round; small rounds need no more tasks than that.
ROWS_PER_TASK = 200_000


def _repeated(places: DataFrame, key: list[str]) -> DataFrame:
    """The places whose ``key`` occurs at another place too, with ``first``, the first of these places.

    No two intervals share their first place, so it serves as their name. One
    line may fill a large part of a corpus, so hot keys are spread.
    """
    first = places.groupBy(*key).agg(F.count(F.lit(1)).alias("places"), F.min(F.struct("doc_id", "line")).alias("first")).filter("places > 1")
    return lookup_join(places, first.drop("places"), key).drop(*key)


def _shortest_runs(lines: DataFrame, least_words: int) -> DataFrame:
    """``doc_id``, ``line`` and ``length`` of the shortest runs of at least ``least_words`` words that start or end at one of the ``lines``.

    Runs don't cross lines that are missing. A run may be listed twice.
    """
    in_doc = Window.partitionBy("doc_id").orderBy("line")
    through = F.sum("words").over(in_doc.rowsBetween(Window.unboundedPreceding, 0))
    lines = lines.select("doc_id", "line", "words", (F.col("line") - F.row_number().over(in_doc)).alias("block"), through.alias("through"))
    lines = lines.withColumn("before", F.col("through") - F.col("words"))
    onward = Window.partitionBy("doc_id", "block").orderBy("before").rangeBetween(0, least_words - 1)
    back = Window.partitionBy("doc_id", "block").orderBy("through").rangeBetween(1 - least_words, 0)
    ends = lines.select("doc_id", "line", "before", "through", F.max("line").over(onward).alias("last"), F.max("through").over(onward).alias("last_through"),
                        F.min("line").over(back).alias("start"), F.min("before").over(back).alias("start_before"))
    run = lambda start, last, words: F.when(words >= least_words, F.struct(start.alias("line"), (last - start + 1).alias("length")))
    line = F.col("line")
    runs = F.array(run(line, F.col("last"), F.col("last_through") - F.col("before")), run(F.col("start"), line, F.col("through") - F.col("start_before")))
    return ends.select("doc_id", F.explode(runs).alias("run")).filter("run is not null").select("doc_id", "run.*")


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id`` and ``lines``, the numbers from 0 of the lines to delete, for documents that have any."""
    line = F.posexplode(F.split("text", "\n", -1)).alias("line", "content")
    places = docs.filter(F.col("text").isNotNull()).select("doc_id", line).select(
        "doc_id", "line", F.xxhash64("content").alias("hash"), F.xxhash64(F.lit(1), "content").alias("other_hash"),
        F.regexp_count("content", F.lit(r"\S+")).cast("long").alias("words"))
    lines = materialize(_repeated(places, ["hash", "other_hash"]))
    repeated, level, reaches, length = lines.select("doc_id", "line"), lines.drop("words"), None, 1
    runs = materialize(_shortest_runs(lines, least_words))
    longest = runs.agg(F.max("length")).first()[0] or 0
    while length <= longest and (rows := level.count()):
        level = level.coalesce(max(8, -(-rows // ROWS_PER_TASK)))
        ending = level.select("doc_id", F.col("line").alias("end_line"), F.col("first").alias("first_2"))
        ended = runs.filter(F.col("length").between(length, 2 * length - 1)).withColumn("end_line", F.col("line") + F.col("length") - length)
        named = materialize(ended.join(level.withColumnRenamed("first", "first_1"), ["doc_id", "line"]).join(ending, ["doc_id", "end_line"]).select(
            "doc_id", "line", "length", (F.col("line") + F.col("length")).alias("reach"), "first_1", "first_2"))
        later = F.struct("doc_id", "line") > F.col("first")
        reach = _repeated(named, ["first_1", "first_2", "length"]).filter(later).select("doc_id", "line", "reach")
        reaches = reach if reaches is None else reaches.unionByName(reach)
        length *= 2
        if length <= longest:
            half = ending.select("doc_id", (F.col("end_line") - length // 2).alias("line"), "first_2")
            pairs = materialize(level.withColumnRenamed("first", "first_1").join(half, ["doc_id", "line"]))
            level = materialize(_repeated(pairs, ["first_1", "first_2"]))
    if reaches is None:
        return repeated.limit(0).select("doc_id", F.array("line").alias("lines"))
    reaches = reaches.groupBy("doc_id", "line").agg(F.max("reach").alias("reach"))
    so_far = Window.partitionBy("doc_id").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    covered = repeated.join(reaches, ["doc_id", "line"], "left").withColumn("reach", F.max("reach").over(so_far)).filter("reach > line")
    return covered.groupBy("doc_id").agg(F.collect_list("line").alias("lines"))


def delete_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Delete the later copies of repeated line runs of at least ``least_words`` words, one or more, from ``text``.

    ``docs`` has a unique ``doc_id``; all its columns are kept, and
    ``removed_lines`` is appended. Earlier means a smaller ``doc_id``, or further
    up in the same document. Lines end at a line feed. Missing and empty texts
    and rows without a ``doc_id`` stay as they are.
    """
    removed = materialize(repeated_lines(docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull()), least_words))
    removed = removed.select(F.col("doc_id").alias("__doc"), F.col("lines").alias("__lines"))
    all_lines = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("__lines"))
    text = F.when(F.col("__lines").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(all_lines, i)), "\n"))
    joined = docs.join(removed, docs["doc_id"] == removed["__doc"], "left")
    return joined.withColumns({"text": text, "removed_lines": F.coalesce(F.size("__lines"), F.lit(0))}).drop("__doc", "__lines")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table without later copies of repeated line runs."""
    return delete_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
