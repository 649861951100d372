"""What a reader sees: amounts, the detail block of an anomaly and the preview of a price job."""

import datetime as dt
import random

from pyspark.sql import functions as F
from ledgerwatch.operators.rules import amount_text
from ledgerwatch.operators.series import preview


def test_amounts_are_their_shortest_decimals(spark):
    r = random.Random(3)
    known = {2e23: "2.0E23", -2e23: "-2.0E23", 1e23: "1.0E23", 8.41e21: "8.41E21", 100.0: "100.0", -114.15: "-114.15", 12345678.9: "1.23456789E7", 0.0005: "5.0E-4"}
    values = [*known, *[float(f"{r.randint(1, 10 ** r.randint(1, 15))}e{r.randint(-30, 30)}") for _ in range(20_000)], *[r.random() * 10 ** r.randint(-200, 200) for _ in range(5_000)]]
    found = spark.createDataFrame([(v,) for v in values], "v double").select("v", amount_text(F.col("v")).alias("t")).collect()
    digits = lambda text: text.lower().split("e")[0].replace(".", "").replace("-", "").strip("0")
    for row in found:
        assert float(row["t"]) == row["v"] and len(digits(row["t"])) <= len(digits(repr(row["v"]))), row
        assert known.get(row["v"], row["t"]) == row["t"]


def test_preview_shows_the_first_rows_with_ties_in_their_further_order(spark):
    time = lambda minute: dt.datetime(2024, 1, 1, 0, minute)
    rows = [(time(5), "a", 1.0), (time(1), "b", 2.0), (time(1), "a", 4.0), (time(1), "a", None), (time(9), "a", 5.0), (time(0), "c", 6.0)]
    found = preview(spark.createDataFrame(rows, "time timestamp_ntz, series string, close double").repartition(4), ["time", "series", "close"], 4).collect()
    assert [tuple(r) for r in found] == [rows[5], rows[3], rows[2], rows[1]]
