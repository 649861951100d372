"""Streaming lenient detection over arriving transaction rows.

Every micro-batch of ``txn_raw``-shaped rows is cleaned, stored, and folded
into per-account moments (count, mean, M2). A batch changes the statistics
of the accounts it holds rows of, and only those: it re-scores every stored
row of exactly those accounts with their new moments and records, in a small
per-account index, which batch holds each account's current answer. So a row
that arrived early is rescored when later rows of its account arrive, and
counts may go down as well as up; accounts a batch does not touch cost
nothing. Stored rows are split into parts by account, so re-reading the
touched accounts' rows prunes the rest of the store.

The moments table and the index have one row per account, whatever the number
of rows; scoring attaches the moments with the skew-safe lookup join.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.operators import report
from ledgerwatch.operators.joins import keep_keys, lookup_join, null_safe_join
from ledgerwatch.operators.rules import classify, flagged
from ledgerwatch.operators.scoring import GROUP, account_group, drop_invalid_amounts, zscore
from ledgerwatch.session import materialize, scratch_path
from ledgerwatch.sources.tables import TXN_COLUMNS, table_path
from ledgerwatch.streaming import state as S
from ledgerwatch.streaming.sources import parquet_stream, run_to_end

ACCOUNT_PARTS = 64
PART_SHARES = 16  #: tasks that may write rows of one part, as an account can hold many of them
FLAT_COLUMNS = ["src_file", "src_line", *TXN_COLUMNS, "anomaly_types", "reason"]


def _dirs(state_dir: str) -> dict[str, str]:
    return {k: os.path.join(state_dir, k) for k in ("progress", "rows", "moments", "results", "index")}


def _account_part():
    return F.pmod(F.xxhash64(F.col(GROUP)), F.lit(ACCOUNT_PARTS)).cast("int")


def _row_schema(spark: SparkSession, source: str) -> T.StructType:
    base = drop_invalid_amounts(spark.read.parquet(source).limit(0)).schema
    return T.StructType([*base.fields, T.StructField(GROUP, T.StringType()), T.StructField("part", T.IntegerType()),
                         T.StructField("batch", T.LongType())])


def _score(rows: DataFrame, moments: DataFrame, ddof: int) -> DataFrame:
    """Flat lenient anomalies of ``rows`` (keyed by account) with these moments."""
    stats = moments.select(GROUP, "n", "mean", S.deviation(F.col("n"), F.col("m2"), ddof).alias("stddev"))
    scored = lookup_join(rows.select(*FLAT_COLUMNS[:-2], GROUP), stats, [GROUP], keep=flagged(zscore()), tested=["amount"]).withColumn("zscore", zscore())
    return classify(scored, style="absolute").select(*FLAT_COLUMNS, GROUP)


def start_lenient_detection(spark: SparkSession, source: str, state_dir: str,
                            max_files_per_trigger: int | None = None, ddof: int = 1):
    """Start the stream; returns the running ``StreamingQuery``.

    Restarting with the same ``state_dir`` resumes after the last committed
    micro-batch.
    """
    d = _dirs(state_dir)
    valid = drop_invalid_amounts(parquet_stream(spark, source, max_files_per_trigger))
    row_schema = _row_schema(spark, source)

    def fold_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        keyed = batch.withColumn(GROUP, account_group("account_id")).withColumn("part", _account_part())
        # Spark sorts each task's rows by part to write them. Dealt out first, a large batch is sorted in memory.
        dealt = keyed.repartition("part", F.pmod("src_line", F.lit(PART_SHARES)))
        dealt.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("part", "batch").parquet(d["rows"])
        all_rows = session.read.schema(row_schema).parquet(d["rows"])
        mine = all_rows.filter(F.col("batch") == batch_id)

        moments = S.batch_moments(mine, [GROUP], "amount")
        before = S.latest_version(session, d["moments"], below=batch_id)
        previous = None if before is None else session.read.parquet(S.version_path(d["moments"], before))
        S.merge_moments(previous, moments, [GROUP]).write.mode("overwrite").parquet(S.version_path(d["moments"], batch_id))
        merged = session.read.parquet(S.version_path(d["moments"], batch_id))

        # Re-score every stored row of the accounts this batch touched.
        touched = materialize(mine.select(GROUP, "part").distinct())
        parts = [r[0] for r in touched.select("part").distinct().collect()]
        keys = touched.select(GROUP)
        # Rows of other accounts in the same parts find no moments and drop out.
        part_rows = all_rows.filter(F.col("part").isin(parts) & (F.col("batch") <= batch_id))
        their_moments = keep_keys(merged, keys, [GROUP])
        fresh = _score(part_rows, their_moments, ddof)
        fresh.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(d["results"])

        redone = keys.withColumn("batch", F.lit(batch_id).cast("long"))
        if before is not None:
            kept = keep_keys(session.read.parquet(S.version_path(d["index"], before)), keys, [GROUP], "left_anti")
            redone = kept.unionByName(redone)
        redone.write.mode("overwrite").parquet(S.version_path(d["index"], batch_id))

    return valid.writeStream.foreachBatch(fold_batch).option("checkpointLocation", d["progress"]).start()


def current_anomalies(spark: SparkSession, source: str, state_dir: str, ddof: int = 1) -> DataFrame:
    """The lenient anomalies of every row stored so far, each account scored
    with its latest moments."""
    d = _dirs(state_dir)
    empty = spark.createDataFrame([], _row_schema(spark, source))
    flat = _score(empty, spark.createDataFrame([], f"{GROUP} string, n long, mean double, m2 double"), ddof).schema
    version = S.latest_version(spark, d["index"])
    results = d["results"]
    jpath = spark._jvm.org.apache.hadoop.fs.Path(results)
    if version is None or not jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath):
        return spark.createDataFrame([], flat).select(*FLAT_COLUMNS)
    index = spark.read.parquet(S.version_path(d["index"], version))
    stored = spark.read.schema(T.StructType([*flat.fields, T.StructField("batch", T.LongType())])).parquet(results)
    return null_safe_join(stored, index, [GROUP, "batch"], "left_semi").select(*FLAT_COLUMNS)


def streaming_lenient_detection(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream ``txn_raw`` through the lenient detector and return the answer
    once every available row has been processed."""
    state_dir = state_dir or scratch_path(spark, "streaming_lenient_detection")
    source = table_path(tables_dir, "txn_raw")
    run_to_end(start_lenient_detection(spark, source, state_dir))
    return current_anomalies(spark, source, state_dir)


def streaming_label_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream ``txn_raw`` and return the current per-label counts plus the total (type NULL)."""
    state_dir = state_dir or scratch_path(spark, "streaming_label_counts")
    source = table_path(tables_dir, "txn_raw")
    run_to_end(start_lenient_detection(spark, source, state_dir))
    return report.label_counts_with_total(current_anomalies(spark, source, state_dir))
