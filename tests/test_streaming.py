"""Streaming jobs: several micro-batches, a stop and a restart from the job's
own progress record; the final answer must equal the batch job."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerwatch.plans.csv_files import strict_csv_detection
from ledgerwatch.plans.transactions import lenient_detection
from ledgerwatch.sources.csv_lines import scan_csv_lines
from ledgerwatch.operators.bars import with_moving_average
from ledgerwatch.streaming import state as S
from ledgerwatch.streaming.bars import current_moving_average, start_bars_moving_average
from ledgerwatch.streaming.detection import current_anomalies, start_lenient_detection
from ledgerwatch.streaming.ingest import (
    current_strict_anomalies,
    ingested_rows,
    start_csv_ingest,
    start_strict_file_detection,
)
from ledgerwatch.streaming.sources import run_to_end
from support import data_dir


def _arrive(df, folder, parts, which):
    """Write the chosen slices of ``df`` into ``folder`` as separate files."""
    for p in which:
        df.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_lenient_detection_resumes(spark, scratch):
    txn = spark.read.parquet(os.path.join(data_dir("odd"), "txn_raw.parquet"))
    sliced = txn.withColumn("_part", F.pmod(F.xxhash64("src_file", "src_line", "txn_id"), F.lit(4)))
    source, state = os.path.join(scratch, "txn"), os.path.join(scratch, "state")
    cols = ["src_file", "src_line", "amount", "anomaly_types", "reason"]

    _arrive(sliced, source, 4, [0, 1])
    run_to_end(start_lenient_detection(spark, source, state, max_files_per_trigger=1))
    first = spark.read.parquet(source)
    assert _rows(current_anomalies(spark, source, state), cols) == _rows(lenient_detection(first), cols)

    _arrive(sliced, source, 4, [2, 3])
    run_to_end(start_lenient_detection(spark, source, state, max_files_per_trigger=1))
    assert S.versions(spark, os.path.join(state, "moments")) == [0, 1, 2, 3]
    assert _rows(current_anomalies(spark, source, state), cols) == _rows(lenient_detection(txn), cols)


def test_csv_ingest_resumes(spark, scratch):
    lines = spark.read.parquet(os.path.join(data_dir("odd"), "txn_csv_lines.parquet"))
    sliced = lines.withColumn("_part", F.pmod(F.xxhash64("line"), F.lit(3)))
    source, state = os.path.join(scratch, "lines"), os.path.join(scratch, "state")
    _arrive(sliced, source, 3, [2])
    run_to_end(start_csv_ingest(spark, source, state, max_files_per_trigger=1))
    _arrive(sliced, source, 3, [0, 1])
    run_to_end(start_csv_ingest(spark, source, state, max_files_per_trigger=1))
    got = ingested_rows(spark, source, state)
    assert _rows(got, got.columns) == _rows(scan_csv_lines(lines), got.columns)


def test_strict_file_detection_resumes(spark, scratch):
    lines = spark.read.parquet(os.path.join(data_dir("odd"), "txn_csv_lines.parquet"))
    sliced = lines.withColumn("_part", F.pmod(F.xxhash64("src_file", "line_no"), F.lit(3)))
    source, state = os.path.join(scratch, "lines"), os.path.join(scratch, "state")
    _arrive(sliced, source, 3, [0, 1])
    run_to_end(start_strict_file_detection(spark, source, state, max_files_per_trigger=1, out=lambda _: None))
    _arrive(sliced, source, 3, [2])
    run_to_end(start_strict_file_detection(spark, source, state, max_files_per_trigger=1, out=lambda _: None))
    got = current_strict_anomalies(spark, source, state)
    expected, _ = strict_csv_detection(lines)
    cols = ["src_file", "line_no", "reason"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_strict_file_is_withdrawn_when_a_bad_line_arrives(spark, scratch):
    schema = "src_file string, line_no long, line string"
    source, state = os.path.join(scratch, "lines"), os.path.join(scratch, "state")
    # Made-up upload lines: one high amount, then a bad line of the same file.
    first = [("u.csv", 1, "time,id,account,amount,merchant,type,location"),
             ("u.csv", 2, "01-01-2024 10:00,T1,AC1,60000,m,transfer,Oslo")]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(source)
    reported: list[str] = []
    run_to_end(start_strict_file_detection(spark, source, state, out=reported.append))
    assert [r["line_no"] for r in current_strict_anomalies(spark, source, state).collect()] == [2]
    spark.createDataFrame([("u.csv", 3, "junk,T2,AC1,5,m,fee,Oslo")], schema).coalesce(1).write.mode("append").parquet(source)
    run_to_end(start_strict_file_detection(spark, source, state, out=reported.append))
    assert current_strict_anomalies(spark, source, state).count() == 0
    assert reported == ["Rejected file: u.csv: first invalid line 3"]


def test_bars_moving_average_with_late_bars(spark, scratch):
    bars = spark.read.parquet(os.path.join(data_dir("odd"), "fx_bars.parquet"))
    # Arrival in received_at order, in three slices.
    ranked = bars.withColumn("_part", F.ntile(3).over(Window.orderBy("received_at")) - 1)
    source, state = os.path.join(scratch, "bars"), os.path.join(scratch, "state")
    _arrive(ranked, source, 3, [0])
    run_to_end(start_bars_moving_average(spark, source, state, max_files_per_trigger=1))
    _arrive(ranked, source, 3, [1, 2])
    run_to_end(start_bars_moving_average(spark, source, state, max_files_per_trigger=1))
    cols = ["feed", "symbol", "timeframe", "bar_time", "received_at", "close", "moving_avg"]
    got = _rows(current_moving_average(spark, source, state), cols)
    expected = _rows(with_moving_average(bars), cols)
    assert len(got) == len(expected)
    assert got == expected


def test_late_bar_recomputes_only_nearby_days(spark, scratch):
    import datetime as dt

    schema = ("feed string, symbol string, timeframe string, bar_time timestamp_ntz, open double, high double, "
              "low double, close double, volume int, received_at timestamp_ntz")
    start = dt.datetime(2024, 1, 1)
    bars = [("lp", "EURNOK", "H1", start + dt.timedelta(hours=6 * i), 1.0, 1.0, 1.0, float(i), 1,
             start + dt.timedelta(hours=6 * i + 1)) for i in range(40)]  # ten days, four bars a day
    source, state = os.path.join(scratch, "bars"), os.path.join(scratch, "state")
    spark.createDataFrame(bars, schema).coalesce(1).write.mode("append").parquet(source)
    run_to_end(start_bars_moving_average(spark, source, state))
    # A late revision of a bar on day 4 arrives in a second batch.
    late = [("lp", "EURNOK", "H1", start + dt.timedelta(days=3, hours=12), 1.0, 1.0, 1.0, 99.0, 1,
             start + dt.timedelta(days=20))]
    spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(source)
    run_to_end(start_bars_moving_average(spark, source, state))
    index = spark.read.parquet(S.version_path(os.path.join(state, "index"), 1))
    redone = sorted(r["day"].day for r in index.filter("batch = 1").collect())
    assert redone == [4, 5, 6]
    got = _rows(current_moving_average(spark, source, state), ["bar_time", "received_at", "moving_avg"])
    everything = spark.read.parquet(source)
    assert got == _rows(with_moving_average(everything), ["bar_time", "received_at", "moving_avg"])
