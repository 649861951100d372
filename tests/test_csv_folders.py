"""Detectors on folders of CSV files. All transactions are made up for the tests."""

import csv
import io
import random

import pytest

from ledgerwatch.plans.csv_files import lenient_file_detection, strict_file_detection
from ledgerwatch.sources.csv_records import join_broken_lines, with_first_line

HEADER = "time,id,account,amount,merchant,type,location"


@pytest.fixture()
def folder(tmp_path):
    (tmp_path / "a b").mkdir()
    (tmp_path / "a b" / "x+[1].csv").write_bytes(
        f'{HEADER}\r\n01-02-2024 10:00,T1,A,60000,"Two\r\n\r\nlines",fee,Bonn\r\n\r\n01-02-2024 10:01,T2,A,70000,"C, ""D""",fee,Bonn'.encode())
    (tmp_path / "open.csv").write_text(f'{HEADER}\n01-02-2024 10:00,T3,A,80000,M,fee,Bonn\n01-02-2024 10:00,T4,A,90000,"M, N,fee,Bonn\nx\n')
    return str(tmp_path)


def test_strict_detector_reads_line_breaks_and_rejects_open_quotes(spark, folder, capsys):
    rows = sorted(strict_file_detection(spark, folder).collect(), key=lambda r: r["line_no"])
    assert [(r["src_file"], r["line_no"], r["data"]["merchant"]) for r in rows] == [
        ("a b/x+[1].csv", 2, "Two\n\nlines"), ("a b/x+[1].csv", 6, 'C, "D"')]
    assert "open.csv: first invalid line 3" in capsys.readouterr().out


def test_lenient_detector_ends_fields_with_their_line(spark, folder):
    rows = {(r["src_file"], r["line_no"]): r["merchant"] for r in lenient_file_detection(spark, folder).collect()}
    assert rows == {("a b/x+[1].csv", 2): "Two", ("a b/x+[1].csv", 6): 'C, "D"', ("open.csv", 2): "M", ("open.csv", 3): "M, N,fee,Bonn"}


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_records_equal_a_sequential_reader(spark, block):
    r, lines, expected = random.Random(block), [], []
    for name in ("p", "q"):
        text = io.StringIO()
        records = [["".join(r.choices('a",\n ', k=r.randint(0, 5))) for _ in range(3)] for _ in range(150)]
        csv.writer(text, lineterminator="\n").writerows(records)
        lines += [(name, i + 1, line) for i, line in enumerate(text.getvalue()[:-1].split("\n"))]
        expected += [(name, record) for record in records]
    found = join_broken_lines(spark.createDataFrame(lines, "src_file string, line_no long, line string"), block).collect()
    read = [(f["src_file"], next(csv.reader(io.StringIO(f["line"], newline="")))) for f in sorted(found, key=lambda f: (f["src_file"], f["line_no"]))]
    assert read == expected


def test_broken_records_of_one_file_are_spread_over_tasks(spark):
    from pyspark.sql import functions as F

    lines = spark.range(9000).select(F.lit("one").alias("src_file"), F.col("id").alias("line_no"), (F.col("id") % 3 == 0).alias("_starts"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = with_first_line(lines, block_lines=100).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert all(r["_first"] == r["line_no"] // 3 * 3 for r in tasks)
    sizes = [sum(r["task"] == task for r in tasks) for task in {r["task"] for r in tasks}]
    assert len(sizes) > 4 and max(sizes) < 4500
