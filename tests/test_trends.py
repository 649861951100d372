"""Flag outcomes and trend turns against plain Python, with prices made up for the tests."""

import datetime as dt
import random

import pytest

from ledgerwatch.operators import trends

BARS = "feed string, symbol string, timeframe string, bar_time timestamp_ntz, open double, high double, low double, close double, volume int, received_at timestamp_ntz"
FLAGS = ("flag_id long, feed string, symbol string, timeframe string, bar struct<time: timestamp_ntz, open: double, high: double, low: double, close: double, "
         "volume: int>, anomaly_types array<string>, reason string, flagged_at timestamp_ntz")
START = dt.datetime(2024, 3, 1)


def bar(series, hours, close, received=0):
    time = START + dt.timedelta(hours=hours)
    return (series, "S", "H1", time, close, close, close, close, 1, time + dt.timedelta(hours=received))


def test_outcomes_use_the_nearest_closes(spark):
    bars = [bar("x", 0, 10.0), bar("x", 5, 7.0), bar("x", 5, 8.0, received=9), bar("x", 6, None), bar("x", 7, float("nan")),
            bar("x", 29, 12.0), bar("x", 100, 0.0), bar("x", 130, 3.0), bar("y", 6, 99.0)]
    flag = lambda i, series, hours: (i, series, "S", "H1", None if hours is None else (START + dt.timedelta(hours=hours), 1.0, 1.0, 1.0, 1.0, 1), ["L"], None, START)
    flags = [flag(1, "x", 5), flag(2, "x", 7), flag(3, "x", -1), flag(4, "x", 100), flag(5, "x", 200), flag(6, "z", 5),
             (7, "x", "S", "H1", (None, 1.0, 1.0, 1.0, 1.0, 1), None, None, START)]
    found = trends.flag_outcomes(spark.createDataFrame(flags, FLAGS), spark.createDataFrame(bars, BARS).repartition(3)).collect()
    hours = lambda time: None if time is None else (time - START).total_seconds() / 3600
    assert {r["flag_id"]: (hours(r["base_time"]), r["base_close"], hours(r["later_time"]), r["later_close"], r["price_move"]) for r in found} == {
        1: (5, 8.0, 29, 12.0, 0.5), 2: (5, 8.0, 100, 0.0, -1.0), 3: (None, None, 29, 12.0, None), 4: (100, 0.0, 130, 3.0, None),
        5: (130, 3.0, None, None, None), 6: (None,) * 5, 7: (None,) * 5}


@pytest.mark.parametrize("part_rows", [3, 500])
def test_turns_equal_a_step_by_step_average(spark, monkeypatch, part_rows):
    monkeypatch.setattr(trends, "PART_ROWS", part_rows)
    r, rows, expected = random.Random(2), [], []
    for series in ("x", "y", "flat"):
        price = fast = slow = trend = None
        for i in range(400):
            price = 1.1 if series == "flat" or i < 5 else price + r.gauss(0, 0.01)
            rows.append(bar(series, i * 0.5 + (48 if i > 200 else 0), price))
            fast = price if fast is None else fast + 2 / 13 * (price - fast)
            slow = price if slow is None else slow + 2 / 27 * (price - slow)
            if abs(fast - slow) > 1e-9 * abs(slow):
                now = "up" if fast > slow else "down"
                if trend not in (None, now):
                    expected.append((series, rows[-1][3], now, pytest.approx(fast, rel=1e-12), pytest.approx(slow, rel=1e-12)))
                trend = now
    found = trends.trend_turns(spark.createDataFrame(rows, BARS).repartition(3)).orderBy("feed", "bar_time").collect()
    assert len(expected) > 10
    assert [(r["feed"], r["bar_time"], r["trend"], r["fast_avg"], r["slow_avg"]) for r in found] == expected
