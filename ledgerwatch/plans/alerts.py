"""Daily alerts without hindsight, and a report on where anomalies concentrate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions import clean_amount, parse_day_first, strip_unicode_ws
from ledgerwatch.functions.text import UNICODE_WS_CHARS
from ledgerwatch.operators import report
from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.operators.rules import DEFAULT_AMOUNT_THRESHOLD, DEFAULT_Z_THRESHOLD, classify, flagged, flagged_cells
from ledgerwatch.operators.scoring import GROUP, account_group, score_transactions, zscore
from ledgerwatch.plans import _sql as q
from ledgerwatch.plans.transactions import LENIENT_DETECTION_SQL
from ledgerwatch.session import materialize, scratch_path
from ledgerwatch.sources.tables import read_table

#: An account is scored once its earlier days hold so many transactions.
MIN_HISTORY = 10


# ---------------------------------------------------------------- daily alerts

def _dated(txn: DataFrame) -> DataFrame:
    rows = txn.select("src_file", "src_line", "txn_id", "account_id", parse_day_first("txn_time").alias("txn_time"), clean_amount("amount").alias("amount"))
    return rows.withColumn(GROUP, account_group("account_id")).withColumn("txn_date", F.to_date("txn_time"))


def daily_account_stats(txn: DataFrame) -> DataFrame:
    """One row per account and day with usable amounts: ``account, txn_date, n, total, squares, lowest, highest``.

    ``total`` is their sum and ``squares`` the sum of squared distances from the day's mean. ``account`` is
    NULL for rows without one. Days can be merged to any longer time.
    """
    v = F.col("amount")
    stats = _dated(txn).groupBy(F.col(GROUP).alias("account"), "txn_date").agg(
        F.count(v).alias("n"), F.sum(v).alias("total"), (F.var_pop(v) * F.count(v)).alias("squares"), F.min(v).alias("lowest"), F.max(v).alias("highest"))
    return stats.filter((F.col("n") > 0) & F.col("txn_date").isNotNull())


def account_history(stats: DataFrame) -> DataFrame:
    """For each account and day of ``stats``, the ``history_count``, ``mean`` and sample deviation ``stddev`` of all earlier days.

    Each day adds its own squares and those of its mean's distance from the mean
    before it. All are positive, so nothing cancels out.
    """
    before = Window.partitionBy("account").orderBy("txn_date").rowsBetween(Window.unboundedPreceding, -1)
    days = stats.withColumn("history_count", F.coalesce(F.sum("n").over(before), F.lit(0)))
    days = days.withColumn("earlier_mean", F.sum("total").over(before) / F.nullif("history_count", F.lit(0)))
    apart = F.pow(F.col("total") / F.col("n") - F.col("earlier_mean"), 2) * F.col("history_count") * F.col("n") / (F.col("history_count") + F.col("n"))
    days = days.withColumn("added", F.col("squares") + F.coalesce(apart, F.lit(0.0)))
    equal = F.min("lowest").over(before) == F.max("highest").over(before)
    spread = F.sqrt(F.sum("added").over(before) / F.when(F.col("history_count") > 1, F.col("history_count") - 1))
    return days.select("account", "txn_date", "history_count", F.when(equal, F.min("lowest").over(before)).otherwise(F.col("earlier_mean")).alias("mean"),
                       F.when(equal, 0.0).otherwise(spread).alias("stddev"))


def daily_alerts(txn: DataFrame, stats: DataFrame, min_history: int = MIN_HISTORY, **join_options) -> DataFrame:
    """Score each transaction against its account's earlier days only.

    ``stats`` holds the daily statistics (see :func:`daily_account_stats`) of
    these transactions and of any days before them, so a nightly run needs only
    the new transactions and the stored table.
    """
    history = account_history(stats).withColumnRenamed("account", GROUP)
    # Rows without a time find no day, and rows without an amount pass no rule.
    rows = lookup_join(_dated(txn), history, [GROUP, "txn_date"], **join_options)
    scored = rows.withColumn("zscore", F.when(F.col("history_count") >= min_history, zscore()).otherwise(0.0))
    return classify(scored).select("src_file", "src_line", "txn_id", "account_id", "txn_time", "amount", "history_count", "mean", "zscore", "anomaly_types")


def daily_alert_job(spark: SparkSession, tables_dir: str, stats_dir: str | None = None) -> DataFrame:
    """Raise the alerts of every day in ``txn_raw`` and print their summary.

    The daily statistics are written to ``stats_dir`` (by default a fresh folder
    under the checkpoint folder), where later runs can add their days.
    """
    txn = read_table(spark, tables_dir, "txn_raw")
    folder = stats_dir or scratch_path(spark, "daily-account-stats")
    daily_account_stats(txn).write.parquet(folder)
    alerts = materialize(daily_alerts(txn, spark.read.parquet(folder)))
    report.print_summary(alerts)
    return alerts


DAILY_ALERT_SQL = f"""
WITH t AS (
  SELECT src_file, src_line, txn_id, account_id, {q.day_first('txn_time')} AS txn_time, {q.clean_amount('amount')} AS amount,
         coalesce(account_id, '') AS grp FROM txn_raw
), u AS (SELECT *, CAST(txn_time AS DATE) AS day FROM t WHERE txn_time IS NOT NULL AND amount IS NOT NULL),
h AS (
  SELECT d.grp, d.day, count(e.amount) AS history_count, favg(e.amount) AS mean,
         CASE WHEN min(e.amount) < max(e.amount) THEN stddev_samp(e.amount) ELSE 0 END AS sd
  FROM (SELECT DISTINCT grp, day FROM u) d LEFT JOIN u e ON e.grp = d.grp AND e.day < d.day GROUP BY d.grp, d.day
), z AS (
  SELECT u.*, history_count, mean, CASE WHEN history_count >= 10 AND sd > 0 THEN (amount - mean) / sd ELSE 0.0 END AS zscore
  FROM u JOIN h USING (grp, day)
)
SELECT src_file, src_line, txn_id, account_id, txn_time, amount, history_count, mean, zscore, {q.labels('abs(zscore) > 3', 'amount > 50000')} AS anomaly_types
FROM z WHERE abs(zscore) > 3 OR amount > 50000
"""


# ---------------------------------------------------------------- anomaly rates

def anomaly_rates(txn: DataFrame, z_threshold: float = DEFAULT_Z_THRESHOLD, amount_threshold: float = DEFAULT_AMOUNT_THRESHOLD, **join_options) -> DataFrame:
    """The number and share of flagged transactions per month, type, merchant and location, and in all.

    Every transaction with a usable amount counts once under each of these
    ``dimension`` s; a missing or empty value is NULL.
    """
    rows = txn.select("account_id", clean_amount("amount").alias("amount"), "txn_time", "txn_type", "merchant", "location")
    fires = flagged(zscore(), z_threshold=z_threshold, amount_threshold=amount_threshold)
    anomalies = score_transactions(rows, keep=fires, tested=["amount"], cells=flagged_cells(z_threshold, amount_threshold), **join_options).filter(fires)
    values = {"all": F.lit("all"), "month": F.date_format(parse_day_first("txn_time"), "yyyy-MM"), "txn_type": F.lower(strip_unicode_ws("txn_type")),
              "merchant": F.col("merchant"), "location": F.col("location")}
    entries = F.array(*[F.struct(F.lit(name).alias("dimension"), F.nullif(value, F.lit("")).alias("value")) for name, value in values.items()])
    # Only the anomalies need their accounts' statistics; all transactions are counted as they are read.
    every = rows.select(F.col("amount").isNotNull().cast("int").alias("usable"), F.lit(None).cast("double").alias("flagged"), F.inline(entries))
    found = anomalies.select(F.lit(0).alias("usable"), F.col("amount").alias("flagged"), F.inline(entries))
    counted = every.unionByName(found).groupBy("dimension", "value").agg(
        F.sum("usable").alias("transactions"), F.count("flagged").alias("anomalies"), F.coalesce(F.sum("flagged"), F.lit(0.0)).alias("anomaly_amount"))
    counted = counted.filter(F.col("transactions") > 0)
    return counted.select("dimension", "value", "transactions", "anomalies", (F.col("anomalies") / F.col("transactions")).alias("anomaly_share"), "anomaly_amount")


def anomaly_rate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the lenient detector's anomalies in ``txn_raw`` concentrate."""
    return anomaly_rates(read_table(spark, tables_dir, "txn_raw"))


def _rates_sql(source: str) -> str:
    entries = ", ".join(f"{{'dimension': '{name}', 'value': nullif({value}, '')}}" for name, value in {
        "all": "'all'", "month": f"strftime({q.day_first('txn_time')}, '%Y-%m')", "txn_type": f"lower(trim(txn_type, '{UNICODE_WS_CHARS}'))",
        "merchant": "merchant", "location": "location"}.items())
    return f"SELECT unnest([{entries}], recursive := true), amount FROM ({source})"


ANOMALY_RATE_SQL = f"""
WITH t AS (
  SELECT dimension, value, count(*) AS transactions
  FROM ({_rates_sql(f"SELECT * REPLACE ({q.clean_amount('amount')} AS amount) FROM txn_raw")}) WHERE amount IS NOT NULL GROUP BY ALL
), a AS (SELECT dimension, value, count(*) AS anomalies, sum(amount) AS total FROM ({_rates_sql(LENIENT_DETECTION_SQL)}) GROUP BY ALL)
SELECT t.dimension, t.value, transactions, coalesce(anomalies, 0) AS anomalies, coalesce(anomalies, 0) / transactions AS anomaly_share,
       coalesce(total, 0) AS anomaly_amount
FROM t LEFT JOIN a ON t.dimension = a.dimension AND t.value IS NOT DISTINCT FROM a.value
"""
