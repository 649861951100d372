"""Accounts whose amounts are all equal have no outliers, however their rows are spread."""

from pyspark.sql import functions as F

from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.plans.transactions import lenient_detection, report_rejected, strict_detection
from ledgerwatch.streaming import state


def constant_accounts(spark):
    """300 accounts with up to about 200 rows of one amount each, made up for the test."""
    rows = spark.range(30_000).select((F.col("id") * 7 % 300).alias("a"), "id")
    return rows.select(
        F.lit("exports/a.csv").alias("src_file"), F.col("id").alias("src_line"), F.lit("05-03-2024 10:00").alias("txn_time"),
        F.concat(F.lit("TXN"), "id").alias("txn_id"), F.concat(F.lit("AC"), "a").alias("account_id"),
        F.format_string("%.2f", F.col("a") * 3.37 + 0.1).alias("amount"), F.lit("m").alias("merchant"),
        F.lit("fee").alias("txn_type"), F.lit("x").alias("location")).repartition(8, "id")


def test_batch_detectors_flag_nothing(spark):
    txn = constant_accounts(spark)
    assert lenient_detection(txn).count() == 0
    assert strict_detection(txn)[0].count() == 0


def test_merged_stream_moments_have_no_deviation(spark):
    rows = constant_accounts(spark).withColumn("amount", F.col("amount").cast("double"))
    merged = None
    for batch in range(3):
        part = state.batch_moments(rows.filter(F.col("src_line") % 3 == batch), ["account_id"], "amount")
        merged = state.merge_moments(merged, part, ["account_id"])
    assert merged.filter("m2 <> 0").count() == 0
    assert merged.agg(F.sum("n")).first()[0] == 30_000


def test_every_rejected_file_is_reported(spark):
    files = spark.range(150).select(F.format_string("f%03d.csv", "id").alias("src_file"), (F.col("id") + 2).alias("first_bad_line"), F.lit(False).alias("accepted"))
    lines = []
    report_rejected(files, out=lines.append)
    assert lines == ["Rejected files: 150", *(f"  f{i:03d}.csv: first invalid line {i + 2}" for i in range(150))]


def test_hot_key_without_a_match_is_spread(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        facts = spark.range(20_000).select(F.when(F.col("id") < 15_000, "none").otherwise(F.col("id").cast("string")).alias("k"), "id")
        table = spark.range(15_000, 20_000).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("v"))
        joined = lookup_join(facts, table, ["k"], how="left", broadcast_bytes=0, rows_per_task=1000)
        sizes = [r["count"] for r in joined.filter("k = 'none'").groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 15_000 and len(sizes) > 3
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
