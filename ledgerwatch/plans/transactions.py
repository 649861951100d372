"""Jobs over ``txn_raw``: transaction rows as exported, every field as text.

The lenient detector cleans amounts (commas and surrounding white space
removed, unusable amounts dropped), scores each amount against its account's
mean and sample deviation, and flags ``|z| > 3`` or ``amount > 50000``. The
strict detector loads each export file whole - a file with any bad time or
amount is rejected - and scores per file and account with the population
deviation. Accounts are exact texts, with NULL and '' pooled into one group.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; the ``*_job``
functions also print the summary a run reports. Each job has a DuckDB query
of the same result beside it (``*_SQL``), used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions import clean_amount, parse_day_first, strict_amount
from ledgerwatch.operators import report
from ledgerwatch.operators.joins import keep_keys, lookup_join
from ledgerwatch.operators.rules import classify, flagged, flagged_cells
from ledgerwatch.operators.scoring import (
    GROUP,
    SCORED,
    account_group,
    file_checked_stats,
    group_stats,
    deviation,
    score_transactions,
    zscore,
)
from ledgerwatch.operators.series import with_previous
from ledgerwatch.plans import _sql as q
from ledgerwatch.session import materialize
from ledgerwatch.sources.tables import TXN_COLUMNS, read_table

ROW_ID = ["src_file", "src_line"]
FLAT_COLUMNS = [*ROW_ID, *TXN_COLUMNS, "anomaly_types", "reason"]


def _txn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "txn_raw")


# ---------------------------------------------------------------- cleaning

def amount_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's amount text and its lenient numeric value (NULL if unusable)."""
    return _txn(spark, tables_dir).select(*ROW_ID, "amount", clean_amount("amount").alias("amount_value"))


AMOUNT_CLEANING_SQL = f"""
SELECT src_file, src_line, amount, {q.clean_amount('amount')} AS amount_value FROM txn_raw
"""


def invalid_amount_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the lenient detector drops because the amount is missing or unusable."""
    t = _txn(spark, tables_dir)
    return t.filter(clean_amount("amount").isNull()).select(*ROW_ID, "txn_id", "account_id", "amount")


INVALID_AMOUNT_ROWS_SQL = f"""
SELECT src_file, src_line, txn_id, account_id, amount FROM txn_raw
WHERE {q.clean_amount('amount')} IS NULL
"""


def txn_time_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's time text and its strict ``dd-MM-yyyy HH:mm`` reading (NULL if malformed)."""
    t = _txn(spark, tables_dir)
    return t.select(*ROW_ID, "txn_time", parse_day_first("txn_time").alias("parsed_time"))


TXN_TIME_PARSING_SQL = f"""
SELECT src_file, src_line, txn_time, {q.day_first('txn_time')} AS parsed_time FROM txn_raw
"""


# ---------------------------------------------------------------- statistics

def account_stats(txn: DataFrame, ddof: int) -> DataFrame:
    """Per pooled account: ``n``, ``mean`` and ``stddev`` of usable amounts."""
    # Aggregates skip NULL amounts, so no row filter is needed (one that would
    # make Spark parse each amount twice); groups without usable amounts go.
    amounts = txn.select(account_group("account_id").alias(GROUP), clean_amount("amount").alias("amount"))
    stats = group_stats(amounts, [GROUP], "amount", ddof).filter(F.col("n") > 0)
    return stats.select(F.col(GROUP).alias("account_id"), "n", "mean", "stddev")


def account_stats_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account profile with the sample deviation (NULL for one row)."""
    return account_stats(_txn(spark, tables_dir), ddof=1)


def account_stats_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account profile with the population deviation (0 for one row)."""
    return account_stats(_txn(spark, tables_dir), ddof=0)


def _stats_sql(fn: str, one_row: str) -> str:
    return f"""
SELECT nullif(account_id, '') AS account_id, count(*) AS n, avg(v) AS mean,
       CASE WHEN count(*) = 1 THEN {one_row} ELSE {fn}(v) END AS stddev
FROM (SELECT account_id, {q.clean_amount('amount')} AS v FROM txn_raw) WHERE v IS NOT NULL
GROUP BY nullif(account_id, '')
"""


ACCOUNT_STATS_SAMPLE_SQL = _stats_sql("stddev_samp", "NULL")
ACCOUNT_STATS_POPULATION_SQL = _stats_sql("stddev_pop", "0.0")


def transaction_zscores(txn: DataFrame, ddof: int, **join_options) -> DataFrame:
    """Usable rows with their account's mean, deviation and signed z-score."""
    rows = txn.select(*ROW_ID, "txn_id", "account_id", "amount")
    scored = score_transactions(rows, ddof=ddof, **join_options)
    return scored.select(*ROW_ID, "txn_id", "account_id", "amount", "mean", "stddev", "zscore")


def transaction_zscores_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transaction_zscores(_txn(spark, tables_dir), ddof=1)


def transaction_zscores_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transaction_zscores(_txn(spark, tables_dir), ddof=0)


def _zscores_sql(fn: str) -> str:
    return f"""
WITH v AS (
  SELECT src_file, src_line, txn_id, account_id, {q.clean_amount('amount')} AS amount,
         nullif(account_id, '') AS grp FROM txn_raw
), u AS (SELECT * FROM v WHERE amount IS NOT NULL),
s AS (SELECT grp, avg(amount) AS mean, {fn}(amount) AS sd, count(*) AS n FROM u GROUP BY grp)
SELECT u.src_file, u.src_line, u.txn_id, u.account_id, u.amount, s.mean,
       CASE WHEN s.n = 1 THEN {'NULL' if fn == 'stddev_samp' else '0.0'} ELSE s.sd END AS stddev,
       CASE WHEN s.n > 1 AND s.sd > 0 THEN (u.amount - s.mean) / s.sd ELSE 0.0 END AS zscore
FROM u JOIN s ON u.grp IS NOT DISTINCT FROM s.grp
"""


TRANSACTION_ZSCORES_SAMPLE_SQL = _zscores_sql("stddev_samp")
TRANSACTION_ZSCORES_POPULATION_SQL = _zscores_sql("stddev_pop")


def zscore_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows more than three sample deviations from their account's mean, either side."""
    z = transaction_zscores(_txn(spark, tables_dir), ddof=1)
    return z.filter(F.abs("zscore") > 3).select(*ROW_ID, "txn_id", "account_id", "amount", "zscore")


ZSCORE_OUTLIERS_SQL = f"""
SELECT src_file, src_line, txn_id, account_id, amount, zscore
FROM ({TRANSACTION_ZSCORES_SAMPLE_SQL}) WHERE abs(zscore) > 3
"""


def high_amount_transactions(spark: SparkSession, tables_dir: str, threshold: float = 50000.0) -> DataFrame:
    """Usable rows whose amount exceeds the threshold (one-sided)."""
    t = _txn(spark, tables_dir).withColumn("amount", clean_amount("amount"))
    return t.filter(F.col("amount") > threshold).select(*ROW_ID, "txn_id", "account_id", "amount")


HIGH_AMOUNT_TRANSACTIONS_SQL = f"""
SELECT src_file, src_line, txn_id, account_id, amount
FROM (SELECT * EXCLUDE (amount), {q.clean_amount('amount')} AS amount FROM txn_raw) WHERE amount > 50000
"""


def detector_variant_comparison(spark: SparkSession, tables_dir: str, **join_options) -> DataFrame:
    """Rows on which the sample and population z-score rules disagree."""
    t = _txn(spark, tables_dir).select(*ROW_ID, "txn_id", "account_id", clean_amount("amount").alias("amount"))
    rows = t.withColumn(GROUP, account_group("account_id")).withColumn(SCORED, F.col("amount").isNotNull())
    v = F.col("amount")
    stats = rows.groupBy(GROUP).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"),
        deviation(v, 1).alias("sd_sample"), deviation(v, 0).alias("sd_population"),
    ).filter(F.col("n") > 0).withColumn(SCORED, F.col("n") > 0)
    # Rows without a usable amount match no statistics row (see score_transactions).
    scored = lookup_join(rows, stats, [GROUP, SCORED], **join_options)
    scored = scored.withColumn("z_sample", zscore("amount", "mean", "sd_sample")).withColumn(
        "z_population", zscore("amount", "mean", "sd_population")
    )
    s_flag, p_flag = F.abs("z_sample") > 3, F.abs("z_population") > 3
    return scored.filter(s_flag != p_flag).select(
        *ROW_ID, "txn_id", "account_id", "amount", "z_sample", "z_population",
        F.when(p_flag, "population only").otherwise("sample only").alias("flagged_by"),
    )


DETECTOR_VARIANT_COMPARISON_SQL = f"""
WITH a AS (
  SELECT s.src_file, s.src_line, s.txn_id, s.account_id, s.amount, s.zscore AS z_sample, p.zscore AS z_population
  FROM ({TRANSACTION_ZSCORES_SAMPLE_SQL}) s
  JOIN ({TRANSACTION_ZSCORES_POPULATION_SQL}) p USING (src_file, src_line, txn_id, amount)
  WHERE s.account_id IS NOT DISTINCT FROM p.account_id
)
SELECT *, CASE WHEN abs(z_population) > 3 THEN 'population only' ELSE 'sample only' END AS flagged_by
FROM a WHERE (abs(z_sample) > 3) <> (abs(z_population) > 3)
"""


# ---------------------------------------------------------------- lenient detector

def lenient_detection(rows: DataFrame, ddof: int = 1, line: str = "src_line",
                      z_threshold: float = 3.0, amount_threshold: float = 50000.0,
                      **join_options) -> DataFrame:
    """Flat anomalies from text rows: the input columns (amount as double),
    ``anomaly_types`` and ``reason`` with |z| to 2 places (half-even, grouped)."""
    scored = score_transactions(rows, ddof=ddof, keep=flagged(zscore(), z_threshold=z_threshold, amount_threshold=amount_threshold), tested=["amount"],
                                cells=flagged_cells(z_threshold, amount_threshold), **join_options)
    anomalies = classify(scored, style="absolute", z_threshold=z_threshold, amount_threshold=amount_threshold)
    return anomalies.select("src_file", line, *TXN_COLUMNS, "anomaly_types", "reason")


def lenient_detection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the lenient detector over all of ``txn_raw`` and print its summary.

    The result is written to the checkpoint folder once, so the summary and
    the caller's reads share it instead of rescoring.
    """
    anomalies = materialize(lenient_detection(_txn(spark, tables_dir)))
    report.print_summary(anomalies)
    return anomalies


def lenient_detection_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lenient detector with the population deviation; same output and text."""
    return lenient_detection(_txn(spark, tables_dir), ddof=0)


def _lenient_sql(fn: str, table: str = "txn_raw", line: str = "src_line") -> str:
    zf, hf = "abs(z) > 3", "amount > 50000"
    return f"""
WITH v AS (
  SELECT src_file, {line}, txn_time, txn_id, account_id, {q.clean_amount('amount')} AS amount,
         merchant, txn_type, location, nullif(account_id, '') AS grp FROM {table}
), u AS (SELECT * FROM v WHERE amount IS NOT NULL),
s AS (SELECT grp, avg(amount) AS mean, {fn}(amount) AS sd, count(*) AS n FROM u GROUP BY grp),
z AS (
  SELECT u.*, CASE WHEN s.n > 1 AND s.sd > 0 THEN (u.amount - s.mean) / s.sd ELSE 0.0 END AS z
  FROM u JOIN s ON u.grp IS NOT DISTINCT FROM s.grp
)
SELECT src_file, {line}, txn_time, txn_id, account_id, amount, merchant, txn_type, location,
       {q.labels(zf, hf)} AS anomaly_types,
       {q.reason('amount', q.absolute_z_text('z'), zf, hf)} AS reason
FROM z WHERE {zf} OR {hf}
"""


LENIENT_DETECTION_SQL = _lenient_sql("stddev_samp")
LENIENT_DETECTION_POPULATION_SQL = _lenient_sql("stddev_pop")


def anomaly_detail_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One readable block per lenient anomaly."""
    detailed = report.detail_text(lenient_detection(_txn(spark, tables_dir)))
    return detailed.select(*ROW_ID, "detail")


ANOMALY_DETAIL_TEXT_SQL = f"""
SELECT src_file, src_line, concat_ws(chr(10),
  'Time: ' || coalesce(txn_time, 'null'),
  'Types: ' || array_to_string(anomaly_types, ', '),
  'Reason: ' || reason,
  'Transaction Details:',
  '  TransactionID: ' || coalesce(txn_id, 'null'),
  '  AccountID: ' || coalesce(account_id, 'null'),
  '  Amount: ' || {q.java_double('amount')},
  '  Merchant: ' || coalesce(merchant, 'null'),
  '  TransactionType: ' || coalesce(txn_type, 'null'),
  '  Location: ' || coalesce(location, 'null'),
  repeat('-', 50)) AS detail
FROM ({LENIENT_DETECTION_SQL})
"""


def anomaly_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of lenient anomalies, each flagged row once."""
    return report.anomaly_total(lenient_detection(_txn(spark, tables_dir)))


ANOMALY_TOTAL_SQL = f"SELECT count(*) AS total FROM ({LENIENT_DETECTION_SQL})"


def anomaly_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient anomalies per label."""
    return report.label_counts(lenient_detection(_txn(spark, tables_dir)))


def _label_counts_sql(source: str) -> str:
    return f"SELECT type, count(*) AS count FROM (SELECT unnest(anomaly_types) AS type FROM ({source})) GROUP BY type"


def _label_counts_with_total_sql(source: str) -> str:
    return f"""
{_label_counts_sql(source)}
UNION ALL SELECT NULL AS type, count(*) AS count FROM ({source})
"""


ANOMALY_LABEL_COUNTS_SQL = _label_counts_sql(LENIENT_DETECTION_SQL)


def anomaly_label_counts_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population-variant anomalies per label, plus the total as type NULL."""
    return report.label_counts_with_total(lenient_detection(_txn(spark, tables_dir), ddof=0))


ANOMALY_LABEL_COUNTS_POPULATION_SQL = _label_counts_with_total_sql(LENIENT_DETECTION_POPULATION_SQL)


def anomaly_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary lines of the lenient detector as rows of ``line``."""
    return report.summary_lines(lenient_detection(_txn(spark, tables_dir)))


ANOMALY_SUMMARY_REPORT_SQL = f"""
SELECT CASE WHEN type IS NULL THEN 'Total anomalies detected: ' || count
            ELSE rpad(type, CAST(greatest(15, length(type)) AS INTEGER), ' ') || ': ' || count END AS line
FROM ({_label_counts_with_total_sql(LENIENT_DETECTION_SQL)})
"""


# ---------------------------------------------------------------- strict detector

def strict_detection(txn: DataFrame, z_threshold: float = 3.0, amount_threshold: float = 50000.0,
                     **join_options) -> tuple[DataFrame, DataFrame]:
    """Strict anomalies and the per-file validation behind them.

    Returns ``(anomalies, files)``. ``files`` has one row per source file:
    ``src_file, rows, first_bad_line, accepted``. Anomalies come only from
    accepted files and are scored per file and account with the population
    deviation; they are nested: ``src_file, src_line, data, anomaly_types,
    reason`` with the signed z (half-up, 2 places) in the reason.
    """
    typed = txn.select(
        *ROW_ID,
        parse_day_first("txn_time").alias("txn_time"),
        "txn_id", "account_id",
        strict_amount("amount").alias("amount"),
        "merchant", "txn_type", "location",
    )
    bad = F.col("txn_time").isNull() | F.col("amount").isNull()
    files, stats = file_checked_stats(typed, bad, line="src_line")
    # Scoring needs only the amounts: every row of an accepted file is valid,
    # so the time is parsed again only for the flagged rows it is shown on.
    keyed = txn.select(
        *ROW_ID, F.col("txn_time").alias("_time_text"), "txn_id", "account_id",
        strict_amount("amount").alias("amount"), "merchant", "txn_type", "location",
    ).withColumn(GROUP, account_group("account_id"))
    # Only accepted files have statistics, so rows of rejected files drop out
    # of the inner join without a filter.
    scored = lookup_join(keyed, stats, ["src_file", GROUP], **join_options).drop("n", GROUP)
    scored = scored.withColumn("zscore", zscore("amount", "mean", "stddev"))
    flagged = classify(scored, style="signed", z_threshold=z_threshold, amount_threshold=amount_threshold)
    anomalies = flagged.withColumn("txn_time", parse_day_first("_time_text")).select(
        *ROW_ID, F.struct(*[F.col(c) for c in TXN_COLUMNS]).alias("data"), "anomaly_types", "reason"
    )
    return anomalies, files


def report_rejected(files: DataFrame, line: str = "first_bad_line", out=print) -> None:
    """Print the number of rejected files, then each with its first bad line."""
    rejected = materialize(files.filter(~F.col("accepted")).select("src_file", line))
    out(f"Rejected files: {rejected.count()}")
    for r in rejected.orderBy("src_file").toLocalIterator():
        out(f"  {r['src_file']}: first invalid line {r[line]}")


def strict_detection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each export file strictly, report rejected files, print the summary
    and return the nested anomalies of accepted files."""
    anomalies, files = strict_detection(_txn(spark, tables_dir))
    report_rejected(files)
    anomalies = materialize(anomalies)
    report.print_summary(anomalies)
    return anomalies


def strict_detection_by_window(txn: DataFrame, z_threshold: float = 3.0, amount_threshold: float = 50000.0) -> DataFrame:
    """Strict anomalies with every row scored in a window over its account's rows in the same file.

    The plain reading of the rule that :func:`strict_detection` computes from
    grouped statistics. A window holds at most the rows of one file.
    """
    typed = txn.select(*ROW_ID, parse_day_first("txn_time").alias("txn_time"), "txn_id", "account_id",
                       strict_amount("amount").alias("amount"), "merchant", "txn_type", "location")
    bad = typed.filter(F.col("txn_time").isNull() | F.col("amount").isNull())
    accepted = keep_keys(typed, bad, ["src_file"], "left_anti")
    scored = score_transactions(accepted, ddof=0, partition_keys=["src_file"], strategy="window")
    flagged = classify(scored, style="signed", z_threshold=z_threshold, amount_threshold=amount_threshold)
    return flagged.select(*ROW_ID, F.struct(*TXN_COLUMNS).alias("data"), "anomaly_types", "reason")


def strict_detection_population_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the windowed strict detector, report rejected files and every row on
    which it and the grouped strict detector differ, and return its anomalies."""
    txn = _txn(spark, tables_dir)
    windowed = materialize(strict_detection_by_window(txn))
    grouped, files = strict_detection(txn)
    report_rejected(files)
    grouped = materialize(grouped)
    only = lambda a, b, where: a.exceptAll(b).select(F.lit(where).alias("found_by"), *ROW_ID, "reason")
    different = materialize(only(windowed, grouped, "window").unionByName(only(grouped, windowed, "groups")))
    print(f"Rows that differ from the grouped detector: {different.count()}")
    for r in different.orderBy(*ROW_ID).toLocalIterator():
        print(f"  {r['src_file']}:{r['src_line']} (only by {r['found_by']}): {r['reason']}")
    return windowed


def strict_anomaly_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict anomalies per label, plus the total as type NULL."""
    anomalies, _ = strict_detection(_txn(spark, tables_dir))
    return report.label_counts_with_total(anomalies)


def _strict_sql() -> str:
    zf, hf = "abs(z) > 3", "amount > 50000"
    return f"""
WITH r AS (
  SELECT src_file, src_line, {q.day_first('txn_time')} AS txn_time, txn_id, account_id,
         {q.strict_amount('amount')} AS amount, merchant, txn_type, location,
         nullif(account_id, '') AS grp FROM txn_raw
), ok AS (
  SELECT src_file FROM r GROUP BY src_file HAVING bool_and(txn_time IS NOT NULL AND amount IS NOT NULL)
), g AS (SELECT r.* FROM r JOIN ok USING (src_file)),
s AS (SELECT src_file, grp, avg(amount) AS mean, stddev_pop(amount) AS sd FROM g GROUP BY src_file, grp),
z AS (
  SELECT g.*, CASE WHEN s.sd > 0 THEN (g.amount - s.mean) / s.sd ELSE 0.0 END AS z
  FROM g JOIN s ON g.src_file = s.src_file AND g.grp IS NOT DISTINCT FROM s.grp
)
SELECT src_file, src_line,
       struct_pack(txn_time := txn_time, txn_id := txn_id, account_id := account_id, amount := amount,
                   merchant := merchant, txn_type := txn_type, location := location) AS data,
       {q.labels(zf, hf)} AS anomaly_types,
       {q.reason('amount', q.signed_z_text('z'), zf, hf)} AS reason
FROM z WHERE {zf} OR {hf}
"""


STRICT_DETECTION_SQL = _strict_sql()
STRICT_ANOMALY_LABEL_COUNTS_SQL = _label_counts_with_total_sql(STRICT_DETECTION_SQL)
LENIENT_LABEL_COUNTS_WITH_TOTAL_SQL = _label_counts_with_total_sql(LENIENT_DETECTION_SQL)


# ---------------------------------------------------------------- location changes

def location_changes(txn: DataFrame) -> DataFrame:
    """Transactions made in another place than the account's transaction before.

    Rows without a valid time, an account or a location take no part. Copies of
    a row stand side by side in an account's order, so they change nothing.
    """
    known = txn.select(*ROW_ID, "txn_id", "account_id", parse_day_first("txn_time").alias("txn_time"), "location").filter(
        F.col("txn_time").isNotNull() & (F.col("account_id") != "") & (F.col("location") != ""))
    order = ["txn_time", *ROW_ID, "txn_id", "location"]
    rows = with_previous(known, ["txn_time", "location"], ["account_id"], order, F.to_date("txn_time"))
    return rows.filter(F.col("location") != F.col("previous.location")).select(
        *known.columns, F.col("previous.txn_time").alias("previous_time"), F.col("previous.location").alias("previous_location"))


def location_change_detection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location changes over all of ``txn_raw``."""
    return location_changes(_txn(spark, tables_dir))


LOCATION_CHANGE_DETECTION_SQL = f"""
WITH k AS (
  SELECT src_file, src_line, txn_id, account_id, {q.day_first('txn_time')} AS txn_time, location FROM txn_raw
), o AS (
  SELECT *, lag(txn_time) OVER w AS previous_time, lag(location) OVER w AS previous_location
  FROM k WHERE txn_time IS NOT NULL AND account_id <> '' AND location <> ''
  WINDOW w AS (PARTITION BY account_id ORDER BY txn_time, src_file, src_line, txn_id NULLS FIRST, location)
)
SELECT * FROM o WHERE location <> previous_location
"""
