"""The side steps of the jobs: printed summaries, rejected-file reports, the
CSV output of the price job and its preview."""

import glob
import os

from ledgerwatch.plans import csv_files, prices, transactions
from support import data_dir


def test_lenient_job_prints_its_summary(spark, capsys):
    result = transactions.lenient_detection_job(spark, data_dir("odd"))
    printed = capsys.readouterr().out.splitlines()
    assert printed[0] == f"Total anomalies detected: {result.count()}"
    assert all(line[15:17] == ": " for line in printed[1:])


def test_strict_jobs_report_rejected_files(spark, capsys):
    csv_files.strict_csv_detection_job(spark, data_dir("odd"))
    out = capsys.readouterr().out
    assert "Rejected files: " in out and "Total anomalies detected: " in out
    rejected = csv_files.strict_file_validation(spark, data_dir("odd")).filter("NOT accepted").collect()
    for r in rejected[:5]:
        assert f"  {r['src_file']}: first invalid line {r['first_bad_line']}" in out


def test_price_job_writes_headerless_csv_and_replaces_it(spark, scratch):
    out_dir = os.path.join(scratch, "smoothed")
    shown: list[str] = []
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "bar_tsv_lines.parquet"))
    first = prices.price_smoothing(spark, lines, out_dir, show=shown.append).count()
    # A second run replaces the folder; the result read back is unchanged.
    again = prices.price_smoothing(spark, lines, out_dir, show=lambda _: None).count()
    assert first == again == prices.bar_tsv_scan(spark, data_dir("sf0.001")).count()
    text = "".join(open(p).read() for p in glob.glob(os.path.join(out_dir, "part-*")))
    assert "src_file" not in text and "moving_avg" not in text
    assert len(text.strip().splitlines()) == first
    assert len(shown) == min(20, first)
    times = [line.split("\t")[2] for line in shown]
    assert times == sorted(times)
