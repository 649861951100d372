"""Line scanners, strict validation, and file round trips."""

import datetime as dt
import os

from ledgerwatch.sources.csv_lines import file_validation, scan_csv_lines, strict_rows
from ledgerwatch.sources.files import read_csv, read_lines, write_csv
from ledgerwatch.sources.tsv_lines import scan_bar_lines

LINES = "src_file string, line_no long, line string"

# Made-up upload files: a clean one, one with a bad amount, one header-only.
CSV = [
    ("good.csv", 1, "﻿time,id,account,amount,merchant,type,location\r"),
    ("good.csv", 2, '01-02-2024 08:00,T1,AC1,12.50,"Shop, Ltd",purchase,Oslo\r'),
    ("good.csv", 3, '" 02-02-2024 09:30 ",T2,AC1, 7 ,"Say ""hi""",fee,Oslo,extra\r'),
    ("good.csv", 4, "\r"),
    ("good.csv", 5, "03-02-2024 10:00,T3,,1e3,,refund,\r"),
    ("bad.csv", 1, "timestamp,transactionId,accountId,amount,merchant,transactionType,location"),
    ("bad.csv", 2, "01-02-2024 08:00,T4,AC2,\"1,234.50\",m,purchase,Bergen"),
    ("bad.csv", 3, ",,,,,,"),
    ("bad.csv", 4, "01-02-2024 08:00,T5,AC2,5"),
    ("empty.csv", 1, "Timestamp,Transaction ID,Account ID,Amount,Merchant,Type,Location"),
]


def test_lenient_scan(spark):
    rows = {(r["src_file"], r["line_no"]): r for r in scan_csv_lines(spark.createDataFrame(CSV, LINES)).collect()}
    assert set(rows) == {("good.csv", 2), ("good.csv", 3), ("good.csv", 5), ("bad.csv", 2), ("bad.csv", 3), ("bad.csv", 4)}
    assert rows[("good.csv", 2)]["merchant"] == "Shop, Ltd"
    assert rows[("good.csv", 3)]["txn_time"] == " 02-02-2024 09:30 "
    assert rows[("good.csv", 3)]["merchant"] == 'Say "hi"'
    assert rows[("good.csv", 3)]["amount"] == " 7 "
    assert rows[("good.csv", 5)]["account_id"] is None and rows[("good.csv", 5)]["location"] is None
    assert all(rows[("bad.csv", 3)][c] is None for c in ["txn_time", "txn_id", "amount", "location"])
    assert rows[("bad.csv", 4)]["merchant"] is None


def test_strict_validation_and_load(spark):
    lines = spark.createDataFrame(CSV, LINES)
    v = {r["src_file"]: (r["data_lines"], r["accepted"], r["first_bad_line"]) for r in file_validation(lines).collect()}
    assert v == {"good.csv": (3, True, None), "bad.csv": (3, False, 2), "empty.csv": (0, True, None)}
    typed = sorted(strict_rows(lines).collect(), key=lambda r: r["line_no"])
    assert [r["line_no"] for r in typed] == [2, 3, 5]
    assert typed[1]["txn_time"] == dt.datetime(2024, 2, 2, 9, 30) and typed[1]["amount"] == 7.0
    assert typed[2]["amount"] == 1000.0 and typed[2]["merchant"] is None


def test_strict_load_through_salted_join(spark):
    lines = spark.createDataFrame(CSV, LINES)
    a = sorted(strict_rows(lines).collect())
    b = sorted(strict_rows(lines, broadcast_bytes=-1, rows_per_task=1).collect())
    assert a == b


def test_bar_scan(spark):
    tsv = [
        ("a.tsv", 1, "time\topen\thigh\tlow\tclose\tvolume\r"),
        ("a.tsv", 2, "2024.03.22 00:00\t0.33929\t0.33962\t0.33929\t0.33956\t214\r"),
        ("a.tsv", 3, "2024.03.22 00:30\t0.3\t0.4\t0.2\t\t\r"),
        ("a.tsv", 4, "time\topen\thigh\tlow\tclose\tvolume\r"),
        ("a.tsv", 5, "2024.03.22 01:00\t0.3\t0.4\t0.2\tNaN\t99\t\r"),
        ("a.tsv", 6, "2024.03.22 01:30\t0.3"),
        ("a.tsv", 7, ""),
        ("b.tsv", 1, "time\topen\thigh\tlow\tclose\tvolume"),
        ("b.tsv", 2, "2024-03-22 00:00:00\t1\t2\t0.5\t1.5\t3000000000"),
        ("b.tsv", 3, "junk\t1\t2\t3\t4\t5"),
    ]
    got = {(r["src_file"], r["line_no"]): r for r in scan_bar_lines(spark.createDataFrame(tsv, LINES)).collect()}
    assert set(got) == {("a.tsv", 2), ("a.tsv", 3), ("a.tsv", 5), ("a.tsv", 6), ("b.tsv", 2)}
    assert got[("a.tsv", 3)]["close"] is None and got[("a.tsv", 3)]["volume"] is None
    assert got[("a.tsv", 5)]["close"] is None and got[("a.tsv", 5)]["volume"] == 99
    assert got[("a.tsv", 6)]["high"] is None
    assert got[("b.tsv", 2)]["volume"] is None and got[("b.tsv", 2)]["time"] == dt.datetime(2024, 3, 22)


def test_read_lines_numbers_every_line(spark, scratch):
    texts = {"one.csv": ["h", "a,b", "", "c\r", "d"], "two.csv": [f"line {i}" for i in range(5000)]}
    for name, lines in texts.items():
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_lines(spark, scratch).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file: dict[str, dict[int, str]] = {}
    for r in got:
        by_file.setdefault(os.path.basename(r["src_file"]), {})[r["line_no"]] = r["line"]
    for name, lines in texts.items():
        assert by_file[name] == {i + 1: line for i, line in enumerate(lines)}


def test_csv_files_end_to_end(spark, scratch):
    folder = os.path.join(scratch, "uploads")
    os.makedirs(folder)
    for name in ["good.csv", "bad.csv"]:
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write("\n".join(line for file, _, line in CSV if file == name) + "\n")
    scanned = scan_csv_lines(read_lines(spark, folder))
    assert scanned.count() == 6
    out = os.path.join(scratch, "out")
    write_csv(scanned, out)
    back = read_csv(spark, out, scanned.schema)
    assert sorted(back.collect()) == sorted(scanned.collect())


def test_read_lines_without_broadcast(spark, scratch):
    with open(os.path.join(scratch, "a.txt"), "w") as f:
        f.write("\n".join(f"l{i}" for i in range(300)) + "\n")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = sorted((r["line_no"], r["line"]) for r in read_lines(spark, scratch).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == [(i + 1, f"l{i}") for i in range(300)]
