"""Physical plans: built-in expressions only, pruned scans, bounded broadcasts."""

import os

import pytest

from ledgerwatch.plans import prices as P
from ledgerwatch.plans import transactions as T
from support import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_plan(spark):
    d = data_dir("sf0.001")
    for job in [T.lenient_detection_population, T.detector_variant_comparison, P.bar_chart_data_job,
                P.bars_moving_average, T.anomaly_detail_text]:
        plan = _plan(job(spark, d))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_statistics_scan_reads_only_two_columns(spark):
    d = data_dir("sf0.001")
    txn = spark.read.parquet(os.path.join(d, "txn_raw.parquet"))
    plan = _plan(T.account_stats(txn, ddof=1))
    assert "ReadSchema: struct<account_id:string,amount:string>" in plan


def test_small_statistics_are_broadcast_and_rows_not_shuffled(spark):
    d = data_dir("sf0.001")
    plan = _plan(T.lenient_detection_population(spark, d))
    assert "BroadcastHashJoin" in plan
    # The only exchange left is the broadcast of the statistics.
    assert "Exchange hashpartitioning" not in plan


def test_salted_path_splits_hot_keys(spark):
    txn = spark.read.parquet(os.path.join(data_dir("sf0.001"), "txn_raw.parquet"))
    plain = T.transaction_zscores(txn, ddof=1)
    salted = T.transaction_zscores(txn, ddof=1, broadcast_bytes=-1, rows_per_task=50)
    assert "__lookup_salt" in _plan(salted)
    cols = ["src_file", "src_line", "zscore"]
    a = sorted((tuple(r) for r in plain.select(*cols).collect()), key=repr)
    b = sorted((tuple(r) for r in salted.select(*cols).collect()), key=repr)
    assert len(a) == len(b) and all(x[:2] == y[:2] and abs(x[2] - y[2]) < 1e-9 for x, y in zip(a, b))


def _all_batch_jobs():
    from ledgerwatch.plans import csv_files as C
    from ledgerwatch.plans import prices as P

    return [
        T.amount_cleaning, T.invalid_amount_rows, T.txn_time_parsing, T.account_stats_sample,
        T.transaction_zscores_population, T.zscore_outliers, T.high_amount_transactions,
        T.detector_variant_comparison, T.lenient_detection_population, T.anomaly_detail_text,
        T.anomaly_total, T.anomaly_label_counts, T.anomaly_label_counts_population,
        T.anomaly_summary_report, T.strict_anomaly_label_counts,
        C.lenient_csv_scan, C.strict_file_validation,
        P.bars_moving_average, P.series_extents, P.candle_shapes, P.scaled_bars, P.bar_index_labels,
        P.flag_bar_match, P.unmatched_bar_flags, P.bar_chart_data_job, P.bar_tsv_scan,
    ]


@pytest.mark.parametrize("job", _all_batch_jobs(), ids=lambda j: j.__name__)
def test_no_cross_join_udf_or_single_partition(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for node in ["CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "ArrowEvalPython", "BatchEvalPython"]:
        assert node not in plan, node
    # Only a global aggregate may gather into one partition: it gathers one
    # partial result per task, not rows.
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            assert i > 0 and "HashAggregate(keys=[]" in lines[i - 1], line
