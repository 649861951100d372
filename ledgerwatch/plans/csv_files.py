"""Jobs over ``txn_csv_lines``: uploaded transaction CSV files, line by line.

The lenient path scans every data line into seven texts and runs the lenient
detector over all files together. The strict path validates each file whole
(any bad data line rejects it), loads typed rows of accepted files and scores
each file on its own with the population deviation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators import report
from ledgerwatch.operators.rules import classify
from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.operators.scoring import GROUP, account_group, file_checked_stats, zscore
from ledgerwatch.plans import _sql as q
from ledgerwatch.plans.transactions import lenient_detection, report_rejected
from ledgerwatch.session import materialize
from ledgerwatch.sources.csv_lines import file_validation, scan_csv_lines, strict_rows, typed_lines
from ledgerwatch.sources.csv_records import join_broken_lines
from ledgerwatch.sources.files import read_folder_lines
from ledgerwatch.sources.tables import TXN_COLUMNS, read_table

LINE_ID = ["src_file", "line_no"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "txn_csv_lines")


def lenient_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of every file as seven text fields bound by position."""
    return scan_csv_lines(_lines(spark, tables_dir))


def lenient_csv_detection(lines: DataFrame, **options) -> DataFrame:
    """Lenient anomalies of scanned CSV lines, all files scored together."""
    return lenient_detection(scan_csv_lines(lines), line="line_no", **options)


def lenient_csv_detection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the files, clean amounts, score accounts, print the summary."""
    anomalies = materialize(lenient_csv_detection(_lines(spark, tables_dir)))
    report.print_summary(anomalies)
    return anomalies


def strict_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: data line count, whether the strict loader accepts it, first bad line."""
    return file_validation(_lines(spark, tables_dir))


def strict_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the files the strict loader accepts; rejected files are reported."""
    lines = _lines(spark, tables_dir)
    validation = materialize(file_validation(lines))
    report_rejected(validation)
    return strict_rows(lines, validation=validation)


def strict_csv_detection(lines: DataFrame, z_threshold: float = 3.0, amount_threshold: float = 50000.0,
                         **join_options) -> tuple[DataFrame, DataFrame]:
    """Nested strict anomalies and the per-file validation behind them.

    File validity and per-(file, account) population statistics come from one
    grouped pass; each accepted file is scored on its own, with the signed z
    in the reason. Returns ``(anomalies, files)``.
    """
    typed = typed_lines(lines, "line_no")
    files, stats = file_checked_stats(typed, ~F.col("_valid"), line="line_no")
    # Only accepted files have statistics and all their lines are valid, so
    # lines of rejected files drop out of the inner join without a filter.
    keyed = typed.drop("_valid", "_is_data").withColumn(GROUP, account_group("account_id"))
    scored = lookup_join(keyed, stats, ["src_file", GROUP], **join_options).drop("n", GROUP)
    flagged = classify(scored.withColumn("zscore", zscore()), style="signed",
                       z_threshold=z_threshold, amount_threshold=amount_threshold)
    anomalies = flagged.select(*LINE_ID, F.struct(*[F.col(c) for c in TXN_COLUMNS]).alias("data"), "anomaly_types", "reason")
    return anomalies, files


def strict_csv_detection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every file whole, report rejected ones, score accepted files,
    print the summary and return the nested anomalies."""
    anomalies, files = strict_csv_detection(_lines(spark, tables_dir))
    report_rejected(files)
    anomalies = materialize(anomalies)
    report.print_summary(anomalies)
    return anomalies


def lenient_file_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Run the lenient detector on all CSV files below ``folder``, print the summary and return the anomalies."""
    rows = scan_csv_lines(read_folder_lines(spark, folder), open_quotes=True)
    anomalies = materialize(lenient_detection(rows, line="line_no"))
    report.print_summary(anomalies)
    return anomalies


def strict_file_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Run the strict detector on all CSV files below ``folder``, whose quoted fields may hold line breaks.

    Rejected files are reported with the line of their first invalid record.
    """
    records = materialize(join_broken_lines(read_folder_lines(spark, folder)))
    anomalies, files = strict_csv_detection(records)
    report_rejected(files)
    anomalies = materialize(anomalies)
    report.print_summary(anomalies)
    return anomalies


# ---------------------------------------------------------------- reference SQL
# A DuckDB reading of the lines: split into fields with the same quoting rules.

_FIELD_RE = r',("(?:[^"]|"")*"|[^,]*)'


def _scan_sql() -> str:
    text = "regexp_replace(line, '\\r$', '')"
    unquote = (
        "nullif(CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
        "THEN replace(f[2:length(f) - 1], '\"\"', '\"') ELSE f END, '')"
    )
    fields = f"list_transform(regexp_extract_all(',' || t, '{_FIELD_RE}', 1), lambda f: {unquote})"
    cols = ", ".join(f"fs[{i + 1}] AS {c}" for i, c in enumerate(TXN_COLUMNS))
    return f"""
WITH l AS (SELECT src_file, line_no, {text} AS t FROM txn_csv_lines),
d AS (SELECT src_file, line_no, t FROM l WHERE line_no <> 1 AND NOT regexp_matches(t, '^{q.WS}*$')),
f AS (SELECT src_file, line_no, {fields} AS fs FROM d)
SELECT src_file, line_no, {cols} FROM f
"""


LENIENT_CSV_SCAN_SQL = _scan_sql()


def _lenient_csv_sql() -> str:
    from ledgerwatch.plans.transactions import _lenient_sql

    return _lenient_sql("stddev_samp", table=f"({LENIENT_CSV_SCAN_SQL})", line="line_no")


LENIENT_CSV_DETECTION_SQL = _lenient_csv_sql()


def _typed_sql() -> str:
    return f"""
WITH l AS (SELECT src_file, line_no, regexp_replace(line, '\\r$', '') AS t FROM txn_csv_lines),
d AS (SELECT src_file, line_no, t, line_no <> 1 AND NOT regexp_matches(t, '^{q.WS}*$') AS is_data FROM l),
f AS (
  SELECT src_file, line_no, is_data,
         list_transform(regexp_extract_all(',' || t, '{_FIELD_RE}', 1),
           lambda f: nullif(CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                            THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END, '')) AS fs
  FROM d
), ty AS (
  SELECT src_file, line_no, is_data, len(fs) >= 7 AS complete,
         {q.day_first('fs[1]')} AS txn_time, fs[2] AS txn_id, fs[3] AS account_id,
         {q.strict_amount('fs[4]')} AS amount, fs[5] AS merchant, fs[6] AS txn_type, fs[7] AS location
  FROM f
)
SELECT *, complete AND txn_time IS NOT NULL AND amount IS NOT NULL AS valid FROM ty
"""


STRICT_FILE_VALIDATION_SQL = f"""
SELECT src_file, CAST(count(*) FILTER (WHERE is_data) AS BIGINT) AS data_lines,
       count(*) FILTER (WHERE is_data AND NOT valid) = 0 AS accepted,
       min(line_no) FILTER (WHERE is_data AND NOT valid) AS first_bad_line
FROM ({_typed_sql()}) GROUP BY src_file
"""

STRICT_CSV_LOAD_SQL = f"""
WITH t AS ({_typed_sql()}),
ok AS (SELECT src_file FROM t GROUP BY src_file HAVING count(*) FILTER (WHERE is_data AND NOT valid) = 0)
SELECT src_file, line_no, txn_time, txn_id, account_id, amount, merchant, txn_type, location
FROM t JOIN ok USING (src_file) WHERE is_data
"""


def _strict_csv_detection_sql() -> str:
    zf, hf = "abs(z) > 3", "amount > 50000"
    return f"""
WITH g AS (SELECT *, nullif(account_id, '') AS grp FROM ({STRICT_CSV_LOAD_SQL})),
s AS (SELECT src_file, grp, avg(amount) AS mean, stddev_pop(amount) AS sd FROM g GROUP BY src_file, grp),
z AS (
  SELECT g.*, CASE WHEN s.sd > 0 THEN (g.amount - s.mean) / s.sd ELSE 0.0 END AS z
  FROM g JOIN s ON g.src_file = s.src_file AND g.grp IS NOT DISTINCT FROM s.grp
)
SELECT src_file, line_no,
       struct_pack(txn_time := txn_time, txn_id := txn_id, account_id := account_id, amount := amount,
                   merchant := merchant, txn_type := txn_type, location := location) AS data,
       {q.labels(zf, hf)} AS anomaly_types,
       {q.reason('amount', q.signed_z_text('z'), zf, hf)} AS reason
FROM z WHERE {zf} OR {hf}
"""


STRICT_CSV_DETECTION_SQL = _strict_csv_detection_sql()
