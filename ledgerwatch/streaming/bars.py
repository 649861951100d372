"""Streaming moving average of arriving price bars, maintained incrementally.

Bars arrive late, out of order and revised. A bar's place never depends on
arrival: series order is bar time, arrival time, then the bar's values. The
moving average of a bar depends only on its (series, day) bucket and the
``n - 1`` values before it, so a micro-batch can only change:

* the buckets it adds bars to, and
* the next ``n - 1`` non-empty buckets of the same series (their first frames
  may reach back into a changed bucket; each non-empty bucket holds at least
  one bar, so ``n - 1`` of them cover any reach).

Each micro-batch stores its bars by day, recomputes exactly those buckets -
reading them together with the ``n - 1`` buckets before them as context - and
writes their new answers under its own batch id. A small index, one row per
(series, day) and versioned per batch, names the batch that holds each
bucket's current answer. Replaying a batch rewrites the same partitions and
index version, and the query checkpoint records progress.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.operators.bars import SERIES, with_moving_average
from ledgerwatch.operators.joins import keep_keys, null_safe_join
from ledgerwatch.session import materialize, scratch_path
from ledgerwatch.sources.tables import table_path
from ledgerwatch.streaming import state as S
from ledgerwatch.streaming.sources import parquet_stream, run_to_end

SMOOTHED_COLUMNS = ["feed", "symbol", "timeframe", "bar_time", "received_at", "close", "moving_avg"]
WINDOW = 3
BUCKET = ["day"]


def _dirs(state_dir: str) -> dict[str, str]:
    return {k: os.path.join(state_dir, k) for k in ("progress", "rows", "results", "index")}


def _by_day(df: DataFrame, batch_id: int) -> DataFrame:
    day = F.to_date("bar_time")
    return (df.withColumn("day", day).withColumn("month", F.trunc(day, "month"))
            .withColumn("batch", F.lit(batch_id).cast("long")))


def _write_partitions(df: DataFrame, path: str) -> None:
    """Write (month, batch) partitions, replacing only the partitions written.

    Storage is by month, not by day, to keep files few; the day stays a column
    and is the unit of recomputation.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month", "batch").parquet(path)


def _with_day_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("day", T.DateType()), T.StructField("month", T.DateType()),
                         T.StructField("batch", T.LongType())])


def buckets_to_recompute(known: DataFrame, touched: DataFrame, n: int = WINDOW) -> DataFrame:
    """Mark every known (series, day) bucket: ``recompute`` if it or one of the
    ``n - 1`` buckets before it was touched, ``context`` if it or one of the
    ``n - 1`` buckets after it is recomputed."""
    marked = null_safe_join(known, touched.withColumn("_touched", F.lit(1)), [*SERIES, *BUCKET], "left")
    w = Window.partitionBy(*SERIES).orderBy(*BUCKET)
    marked = marked.withColumn(
        "recompute", F.max(F.coalesce(F.col("_touched"), F.lit(0))).over(w.rowsBetween(1 - n, 0)) == 1
    )
    return marked.withColumn(
        "context", F.max(F.col("recompute").cast("int")).over(w.rowsBetween(0, n - 1)) == 1
    ).drop("_touched")


def start_bars_moving_average(spark: SparkSession, source: str, state_dir: str,
                              max_files_per_trigger: int | None = None, n: int = WINDOW):
    """Start the stream; each micro-batch updates the affected buckets' answers."""
    d = _dirs(state_dir)
    stream = parquet_stream(spark, source, max_files_per_trigger)
    bar_schema = stream.schema

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        _write_partitions(_by_day(batch, batch_id), d["rows"])
        touched = session.read.schema(_with_day_batch(bar_schema)).parquet(d["rows"]).filter(
            F.col("batch") == batch_id
        ).select(*SERIES, *BUCKET).distinct()

        before = S.latest_version(session, d["index"], below=batch_id)
        if before is None:
            index = session.createDataFrame([], T.StructType([*[bar_schema[k] for k in SERIES],
                                                               T.StructField("day", T.DateType()),
                                                               T.StructField("batch", T.LongType())]))
        else:
            index = session.read.parquet(S.version_path(d["index"], before))
        known = index.select(*SERIES, *BUCKET).unionByName(touched).distinct()
        # One small row per known bucket, used three times below: written once.
        plan = materialize(buckets_to_recompute(known, touched, n))

        rows = session.read.schema(_with_day_batch(bar_schema)).parquet(d["rows"]).filter(F.col("batch") <= batch_id)
        context_rows = keep_keys(rows, plan.filter("context"), [*SERIES, *BUCKET])
        smoothed = with_moving_average(context_rows.drop("batch", "month"), n=n)
        redo = plan.filter("recompute").select(*SERIES, *BUCKET)
        fresh = keep_keys(smoothed, redo, [*SERIES, *BUCKET])
        _write_partitions(_by_day(fresh.select(*SMOOTHED_COLUMNS), batch_id), d["results"])

        kept = keep_keys(index, redo, [*SERIES, *BUCKET], "left_anti")
        updated = kept.unionByName(redo.withColumn("batch", F.lit(batch_id).cast("long")))
        updated.write.mode("overwrite").parquet(S.version_path(d["index"], batch_id))

    return stream.writeStream.foreachBatch(update).option("checkpointLocation", d["progress"]).start()


def current_moving_average(spark: SparkSession, source: str, state_dir: str) -> DataFrame:
    """The current 3-bar moving average of every bar that has arrived."""
    d = _dirs(state_dir)
    bar_schema = spark.read.parquet(source).schema
    out_schema = T.StructType([bar_schema[c] for c in SMOOTHED_COLUMNS[:-1]] + [T.StructField("moving_avg", T.DoubleType())])
    version = S.latest_version(spark, d["index"])
    if version is None:
        return spark.createDataFrame([], out_schema)
    index = spark.read.parquet(S.version_path(d["index"], version))
    results = spark.read.schema(_with_day_batch(out_schema)).parquet(d["results"])
    current = null_safe_join(results.drop("month"), index, [*SERIES, *BUCKET, "batch"], "left_semi")
    return current.select(*SMOOTHED_COLUMNS)


def streaming_bars_moving_average(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream ``fx_bars`` and return the moving average once all bars are in."""
    state_dir = state_dir or scratch_path(spark, "streaming_bars_moving_average")
    source = table_path(tables_dir, "fx_bars")
    run_to_end(start_bars_moving_average(spark, source, state_dir))
    return current_moving_average(spark, source, state_dir)
