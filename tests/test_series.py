"""Series windows: the bucketed plan must equal the plain window."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators.series import moving_average, series_positions

BAR_SCHEMA = "feed string, time timestamp_ntz, seq long, close double"


def _bars(spark, rows):
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_moving_average_known_values(spark):
    start = dt.datetime(2024, 1, 1)
    closes = [100, 102, 101, 106, 108, 104]
    rows = [("s", start + dt.timedelta(minutes=30 * i), i, float(c)) for i, c in enumerate(closes)]
    got = moving_average(_bars(spark, rows), "close", ["feed"], ["time", "seq"]).orderBy("seq").collect()
    assert [r["moving_avg"] for r in got] == [100.0, 101.0, 101.0, 103.0, 105.0, 106.0]


def test_moving_average_skips_nulls_but_keeps_their_slot(spark):
    start = dt.datetime(2024, 1, 1)
    closes = [100, 102, 101, None, 107, 110]
    rows = [("s", start + dt.timedelta(hours=7 * i), i, None if c is None else float(c)) for i, c in enumerate(closes)]
    for bucket in [None, F.to_date("time")]:
        got = moving_average(_bars(spark, rows), "close", ["feed"], ["time", "seq"], bucket=bucket).orderBy("seq").collect()
        assert [r["moving_avg"] for r in got] == [100.0, 101.0, 101.0, 101.5, 104.0, 108.5]


def _random_series(seed):
    rng = random.Random(seed)
    rows = []
    for feed in ["a", "b", None]:
        t = dt.datetime(2024, 1, 1)
        for i in range(rng.randint(0, 300)):
            t += dt.timedelta(minutes=rng.choice([1, 30, 30, 30, 600, 3000]))
            close = None if rng.random() < 0.05 else round(rng.uniform(1, 2), 5)
            rows.append((feed, t, i, close))
            if rng.random() < 0.05:
                rows.append((feed, t, i, close))  # an exact repeat
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("n", [1, 2, 3, 7])
@pytest.mark.parametrize("seed", [1, 2])
def test_bucketed_moving_average_equals_plain(spark, n, seed):
    df = _bars(spark, _random_series(seed))
    plain = moving_average(df, "close", ["feed"], ["time", "seq"], n=n)
    for bucket in [F.to_date("time"), F.date_trunc("hour", "time")]:
        bucketed = moving_average(df, "close", ["feed"], ["time", "seq"], n=n, bucket=bucket)
        key = lambda r: (r["feed"] or "", r["time"], r["seq"], r["moving_avg"] or -1)
        a = sorted(plain.collect(), key=key)
        b = sorted(bucketed.collect(), key=key)
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert x["feed"] == y["feed"] and x["seq"] == y["seq"]
            assert (x["moving_avg"] is None and y["moving_avg"] is None) or x["moving_avg"] == pytest.approx(y["moving_avg"])


@pytest.mark.parametrize("seed", [3, 4])
def test_bucketed_positions_equal_plain(spark, seed):
    df = _bars(spark, _random_series(seed))
    plain = series_positions(df, ["feed"], ["time", "seq"])
    bucketed = series_positions(df, ["feed"], ["time", "seq"], bucket=F.to_date("time"))
    key = lambda r: (r["feed"] or "", r["position"])
    assert [(r["feed"], r["position"], r["seq"]) for r in sorted(plain.collect(), key=key)] == \
        [(r["feed"], r["position"], r["seq"]) for r in sorted(bucketed.collect(), key=key)]


def test_empty_series(spark):
    df = _bars(spark, [])
    assert moving_average(df, "close", ["feed"], ["time"], bucket=F.to_date("time")).count() == 0
    assert series_positions(df, ["feed"], ["time"], bucket=F.to_date("time")).count() == 0


def test_bucketed_plan_has_no_single_partition_window(spark):
    df = _bars(spark, _random_series(1))
    plan = moving_average(df, "close", ["feed"], ["time", "seq"], bucket=F.to_date("time"))._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_expand_copies_in_chunks(spark):
    from ledgerwatch.operators.series import expand_copies

    df = spark.createDataFrame([("a", 7), ("b", 1), ("c", 3)], "k string, _copies long")
    got = sorted((r["k"], r["_copy"]) for r in expand_copies(df, chunk=3).collect())
    assert got == [("a", i) for i in range(7)] + [("b", 0)] + [("c", i) for i in range(3)]


def test_many_copies_of_one_bar(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [("s", start + dt.timedelta(minutes=30 * i), i, float(100 + i)) for i in range(6)]
    rows += [rows[3]] * 40  # one bar delivered 41 times
    df = _bars(spark, rows)
    bucket = F.to_date("time")
    for n in [2, 3, 5]:
        plain = sorted((r["seq"], r["moving_avg"]) for r in moving_average(df, "close", ["feed"], ["time", "seq"], n=n).collect())
        bucketed = sorted((r["seq"], r["moving_avg"]) for r in moving_average(df, "close", ["feed"], ["time", "seq"], n=n, bucket=bucket).collect())
        assert plain == bucketed
    positions = sorted(r["position"] for r in series_positions(df, ["feed"], ["time", "seq"], bucket=bucket).collect())
    assert positions == list(range(46))
