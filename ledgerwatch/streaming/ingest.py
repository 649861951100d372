"""Streaming ingestion of raw transaction file lines.

Lines of a file may arrive in any order and in several micro-batches. Header
and blank lines are recognised from the line itself and its number, so the
lenient scan is a stateless per-line transformation written to a Parquet
sink; the sink's commit log and the query checkpoint make the output
exactly-once across restarts.

The strict detector needs whole files. Its stream keeps, per file, the data
line count and the first invalid line, and per (file, account) the amount
moments. A micro-batch re-scores only the files it touched, so a file that
looked valid is withdrawn as soon as a bad line of it arrives, and newly
rejected files are reported as they appear.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.operators import report
from ledgerwatch.operators.joins import keep_keys, lookup_join
from ledgerwatch.operators.rules import classify
from ledgerwatch.operators.scoring import GROUP, account_group, zscore
from ledgerwatch.session import materialize, scratch_path
from ledgerwatch.sources.csv_lines import scan_csv_lines, typed_lines
from ledgerwatch.sources.tables import TXN_COLUMNS, table_path
from ledgerwatch.streaming import state as S
from ledgerwatch.streaming.sources import parquet_stream, run_to_end


def start_csv_ingest(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None):
    """Start the lenient line scan as a stream into ``state_dir/rows``."""
    scanned = scan_csv_lines(parquet_stream(spark, source, max_files_per_trigger))
    return (
        scanned.writeStream.format("parquet")
        .option("path", os.path.join(state_dir, "rows"))
        .option("checkpointLocation", os.path.join(state_dir, "progress"))
        .outputMode("append")
        .start()
    )


def ingested_rows(spark: SparkSession, source: str, state_dir: str) -> DataFrame:
    """Rows the ingest stream has committed so far."""
    schema = scan_csv_lines(spark.read.parquet(source).limit(0)).schema
    rows = os.path.join(state_dir, "rows")
    if not _exists(spark, rows):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(rows)


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def streaming_csv_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream ``txn_csv_lines`` into seven-text-field rows and return what was ingested."""
    state_dir = state_dir or scratch_path(spark, "streaming_csv_ingest")
    source = table_path(tables_dir, "txn_csv_lines")
    run_to_end(start_csv_ingest(spark, source, state_dir))
    return ingested_rows(spark, source, state_dir)


# ---------------------------------------------------------------- strict files

# Stored lines are spread over this many parts by file, so re-reading the
# lines of the files a micro-batch touched prunes most of the store.
FILE_PARTS = 64


def _strict_dirs(state_dir: str) -> dict[str, str]:
    return {k: os.path.join(state_dir, k) for k in ("progress", "rows", "files", "moments", "results", "index")}


def _file_part(c: str = "src_file"):
    return F.pmod(F.xxhash64(F.col(c)), F.lit(FILE_PARTS)).cast("int")


def _merge_files(previous: DataFrame | None, current: DataFrame) -> DataFrame:
    both = current if previous is None else previous.unionByName(current)
    return both.groupBy("src_file").agg(
        F.sum("data_lines").cast("long").alias("data_lines"), F.min("first_bad_line").alias("first_bad_line")
    )


def _row_schema(spark: SparkSession, source: str) -> T.StructType:
    base = typed_lines(spark.read.parquet(source).limit(0), "line_no").drop("_is_data").schema
    return T.StructType([*base.fields, T.StructField("part", T.IntegerType()), T.StructField("batch", T.LongType())])


def _score_files(rows: DataFrame, moments: DataFrame, accepted: DataFrame) -> DataFrame:
    """Nested strict anomalies of ``rows``, scored with the population deviation
    of their (file, account) moments; only files in ``accepted`` have statistics."""
    stats = moments.join(accepted, "src_file", "left_semi").select(
        "src_file", GROUP, "n", "mean", S.deviation(F.col("n"), F.col("m2"), 0).alias("stddev")
    )
    keyed = rows.select("src_file", "line_no", *TXN_COLUMNS).withColumn(GROUP, account_group("account_id"))
    scored = lookup_join(keyed, stats, ["src_file", GROUP]).withColumn("zscore", zscore())
    flagged = classify(scored, style="signed")
    return flagged.select(
        "src_file", "line_no", F.struct(*[F.col(c) for c in TXN_COLUMNS]).alias("data"), "anomaly_types", "reason"
    )


def start_strict_file_detection(spark: SparkSession, source: str, state_dir: str,
                                max_files_per_trigger: int | None = None, out=print):
    """Start the strict stream.

    Each micro-batch stores its typed lines, folds per-file validity and
    per-(file, account) moments, reports files it rejects, and re-scores only
    the files it touched: their answers go under the batch id, and a per-file
    index records which batch holds each file's current answer (a file
    rejected by this batch points at no rows).
    """
    d = _strict_dirs(state_dir)
    typed = typed_lines(parquet_stream(spark, source, max_files_per_trigger), "line_no", every_line=True)
    row_schema = _row_schema(spark, source)

    def fold_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        stored = batch.filter(F.col("_is_data")).drop("_is_data").withColumn("part", _file_part()).withColumn(
            "batch", F.lit(batch_id).cast("long"))
        stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part", "batch").parquet(d["rows"])
        all_rows = session.read.schema(row_schema).parquet(d["rows"])
        mine = all_rows.filter(F.col("batch") == batch_id)

        files = batch.groupBy("src_file").agg(
            F.count_if(F.col("_is_data")).cast("long").alias("data_lines"),
            F.min(F.when(F.col("_is_data") & ~F.col("_valid"), F.col("line_no"))).alias("first_bad_line"),
        )
        before = S.latest_version(session, d["files"], below=batch_id)
        prev_files = None if before is None else session.read.parquet(S.version_path(d["files"], before))
        _merge_files(prev_files, files).write.mode("overwrite").parquet(S.version_path(d["files"], batch_id))
        merged_files = session.read.parquet(S.version_path(d["files"], batch_id))

        valid = mine.filter(F.col("_valid")).withColumn(GROUP, account_group("account_id"))
        moments = S.batch_moments(valid, ["src_file", GROUP], "amount")
        prev_m = None if before is None else session.read.parquet(S.version_path(d["moments"], before))
        S.merge_moments(prev_m, moments, ["src_file", GROUP]).write.mode("overwrite").parquet(
            S.version_path(d["moments"], batch_id)
        )
        merged_moments = session.read.parquet(S.version_path(d["moments"], batch_id))

        # Re-score the files this batch touched, reading only their parts of the store.
        touched = materialize(batch.select("src_file").distinct())
        parts = [r[0] for r in touched.select(_file_part()).distinct().collect()]
        their_rows = keep_keys(all_rows.filter(F.col("part").isin(parts) & (F.col("batch") <= batch_id)),
                               touched, ["src_file"])
        accepted = keep_keys(merged_files.filter(F.col("first_bad_line").isNull()), touched, ["src_file"])
        fresh = _score_files(their_rows, merged_moments, accepted.select("src_file"))
        fresh.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(d["results"])

        index_before = None if before is None else session.read.parquet(S.version_path(d["index"], before))
        redone = touched.withColumn("batch", F.lit(batch_id).cast("long"))
        if index_before is not None:
            redone = keep_keys(index_before, touched, ["src_file"], "left_anti").unionByName(redone)
        index = redone
        index.write.mode("overwrite").parquet(S.version_path(d["index"], batch_id))

        now = merged_files.filter(F.col("first_bad_line").isNotNull())
        if prev_files is not None:
            was = prev_files.filter(F.col("first_bad_line").isNotNull()).select("src_file")
            now = now.join(was, "src_file", "left_anti")
        for r in now.select("src_file", "first_bad_line").orderBy("src_file").toLocalIterator():
            out(f"Rejected file: {r['src_file']}: first invalid line {r['first_bad_line']}")

    return typed.writeStream.foreachBatch(fold_batch).option("checkpointLocation", d["progress"]).start()


def current_strict_anomalies(spark: SparkSession, source: str, state_dir: str) -> DataFrame:
    """Strict anomalies of the files accepted so far, each scored on its own."""
    d = _strict_dirs(state_dir)
    row_schema = _row_schema(spark, source)
    empty_moments = spark.createDataFrame([], f"src_file string, {GROUP} string, n long, mean double, m2 double, low double, high double")
    nested = _score_files(spark.createDataFrame([], row_schema), empty_moments,
                          spark.createDataFrame([], "src_file string")).schema
    version = S.latest_version(spark, d["index"])
    if version is None or not _exists(spark, d["results"]):
        return spark.createDataFrame([], nested)
    index = spark.read.parquet(S.version_path(d["index"], version))
    results = spark.read.schema(T.StructType([*nested.fields, T.StructField("batch", T.LongType())])).parquet(d["results"])
    return results.join(index, ["src_file", "batch"], "left_semi").select(*nested.fieldNames())


def streaming_strict_file_detection(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream ``txn_csv_lines`` through the strict detector; return the anomalies
    of accepted files once every available line has been processed."""
    state_dir = state_dir or scratch_path(spark, "streaming_strict_file_detection")
    source = table_path(tables_dir, "txn_csv_lines")
    run_to_end(start_strict_file_detection(spark, source, state_dir))
    result = current_strict_anomalies(spark, source, state_dir)
    report.print_summary(result)
    return result
