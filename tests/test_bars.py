"""Bar analytics on a small series with known values."""

import datetime as dt

import pytest

from ledgerwatch.operators import bars as B
from ledgerwatch.plans.prices import chart_data

SCHEMA = ("feed string, symbol string, timeframe string, bar_time timestamp_ntz, open double, high double, "
          "low double, close double, volume int, received_at timestamp_ntz")
FLAG_SCHEMA = ("flag_id long, feed string, symbol string, timeframe string, "
               "bar struct<time: timestamp_ntz, open: double, high: double, low: double, close: double, volume: int>, "
               "anomaly_types array<string>, reason string, flagged_at timestamp_ntz")

START = dt.datetime(2024, 1, 1)
VALUES = [(100, 101, 99, 100, 10), (100, 103, 100, 102, 20), (102, 102.5, 100.5, 101, 5),
          (101, 106, 101, 106, 40), (106, 109, 105, 108, 30), (108, 108, 103, 104, 10)]


@pytest.fixture(scope="module")
def bars(spark):
    rows = [("lp", "EURNOK", "M30", START + dt.timedelta(minutes=30 * i), *map(float, v[:4]), v[4],
             START + dt.timedelta(minutes=30 * i + 31)) for i, v in enumerate(VALUES)]
    # A late exact repeat of the third bar, delivered out of order.
    rows.insert(0, rows[2])
    return spark.createDataFrame(rows, SCHEMA)


def test_extents(bars):
    e = B.series_extents(bars).collect()[0]
    assert (e["bars"], e["max_price"], e["min_price"], e["price_range"], e["max_volume"]) == (7, 109.0, 99.0, 10.0, 40)


def test_candles_and_scaling(bars):
    got = B.with_scaled_prices(B.with_candle_shape(bars)).dropDuplicates(["bar_time"]).orderBy("bar_time").collect()
    assert [r["direction"] for r in got] == ["down", "up", "down", "up", "up", "down"]
    assert [r["y_close"] for r in got] == pytest.approx([0.9, 0.7, 0.8, 0.3, 0.1, 0.5])
    assert [r["volume_share"] for r in got] == pytest.approx([0.25, 0.5, 0.125, 1.0, 0.75, 0.25])


def test_scaling_with_zero_range(spark):
    flat = spark.createDataFrame([("f", "S", "H1", START, 1.0, 1.0, 1.0, 1.0, 0, START)], SCHEMA)
    r = B.with_scaled_prices(flat).collect()[0]
    assert r["y_close"] is None and r["volume_share"] is None


def test_index_labels_and_flag_match(spark, bars):
    indexed = B.with_time_label(B.with_bar_index(bars)).orderBy("bar_index").collect()
    assert [r["bar_index"] for r in indexed] == list(range(7))
    assert [r["time_label"] is not None for r in indexed] == [True, False, False, False, False, True, False]
    assert indexed[0]["time_label"] == "2024-01-01T00:00"
    bar = lambda i: (START + dt.timedelta(minutes=30 * i), *map(float, VALUES[i][:4]), VALUES[i][4])
    flags = spark.createDataFrame([
        (1, "lp", "EURNOK", "M30", bar(2), ["Price Spike"], "r", START),
        (2, "lp", "EURNOK", "M30", bar(2), None, None, START),
        (3, "lp", "EURNOK", "M30", (START, 1.0, 1.0, 1.0, 1.0, 1), ["Wide Range"], "r", START),
        (4, "lp", "EURNOK", "M30", bar(5), ["Volume Surge", "Wide Range"], "r", START),
    ], FLAG_SCHEMA)
    matched = {r["flag_id"]: (r["bar_index"], r["labels"]) for r in B.match_flags(flags, B.with_bar_index(bars)).collect()}
    # The repeated third bar sits at positions 2 and 3; flags go to the first.
    assert matched == {1: (2, "Price Spike"), 2: (2, ""), 4: (6, "Volume Surge,Wide Range")}
    assert [r["flag_id"] for r in B.unmatched_flags(flags, bars).collect()] == [3]
    chart = {r["bar_index"]: r["flag_labels"] for r in chart_data(bars, flags).collect()}
    assert chart[2] == ["Price Spike", ""] and chart[3] is None and chart[6] == ["Volume Surge,Wide Range"]


def test_scaling_through_salted_join(bars):
    cols = ["bar_time", "received_at", "y_open", "y_close", "volume_share"]
    plain = sorted(tuple(r) for r in B.with_scaled_prices(bars).select(*cols).collect())
    salted = sorted(tuple(r) for r in B.with_scaled_prices(bars, broadcast_bytes=-1, rows_per_task=1).select(*cols).collect())
    assert plain == salted
