"""Jobs over price bars: ``fx_bars`` (delivered OHLCV bars), ``bar_flags``
(flags raised on bars upstream) and ``bar_tsv_lines`` (raw TSV bar files).

Series are (feed, symbol, timeframe) for delivered bars and one series per
file for TSV files. Windows over a series run bucketed by day (see
:mod:`ledgerwatch.operators.series`), so one long series never lands in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators import bars as B
from ledgerwatch.operators.joins import null_safe_join
from ledgerwatch.operators.series import moving_average, preview
from ledgerwatch.operators.trends import flag_outcomes, trend_turns
from ledgerwatch.plans import _sql as q
from ledgerwatch.session import scratch_path
from ledgerwatch.sources.files import read_csv, write_csv
from ledgerwatch.sources.tables import read_table
from ledgerwatch.sources.tsv_lines import scan_bar_lines

SERIES = B.SERIES
BAR_ID = [*SERIES, "bar_time", "received_at"]
SMOOTHED_COLUMNS = [*BAR_ID, "close", "moving_avg"]
TSV_BAR_COLUMNS = ["src_file", "line_no", "time", "open", "high", "low", "close", "volume"]
PREVIEW_ROWS = 20


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fx_bars")


def _flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bar_flags")


def bars_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar with the 3-bar moving average of the close in its series."""
    return B.with_moving_average(_bars(spark, tables_dir)).select(*SMOOTHED_COLUMNS)


def series_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: bar count, price extremes and range, largest volume."""
    return B.series_extents(_bars(spark, tables_dir))


def candle_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar as a candle: direction, body bounds and high-low range."""
    shaped = B.with_candle_shape(_bars(spark, tables_dir))
    return shaped.select(*BAR_ID, "direction", "body_low", "body_high", "bar_range")


def scaled_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar's prices scaled to its series' range (0 at the top) and volume share."""
    scaled = B.with_scaled_prices(_bars(spark, tables_dir))
    return scaled.select(*BAR_ID, "y_open", "y_high", "y_low", "y_close", "volume_share")


def bar_index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar's 0-based position in its series and a time label on every fifth."""
    indexed = B.with_time_label(B.with_bar_index(_bars(spark, tables_dir)))
    return indexed.select(*BAR_ID, "bar_index", "time_label")


def flag_bar_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flag placed on the first bar of its series equal to it in every field."""
    indexed = B.with_bar_index(_bars(spark, tables_dir))
    return B.match_flags(_flags(spark, tables_dir), indexed)


def unmatched_bar_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags that match no bar of their series."""
    return B.unmatched_flags(_flags(spark, tables_dir), _bars(spark, tables_dir))


def smoothed_bars_preview(spark: SparkSession, tables_dir: str, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first smoothed bars in time order (then series, then series order).

    Every bar that enters the frame of a shown bar is earlier in its series, so
    its bar time is no later than the last shown bar's. A top-k finds that
    time; only bars up to it (a filter pushed to the scan) are smoothed.
    """
    bars = _bars(spark, tables_dir)
    order = ["bar_time", *SERIES, *B.SERIES_ORDER[1:]]
    cut = preview(bars, order, rows).agg(
        F.date_format(F.max("bar_time"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("cut")
    ).first()["cut"]
    if cut is not None:
        bars = bars.filter(F.col("bar_time") <= F.to_timestamp_ntz(F.lit(cut)))
    smoothed = B.with_moving_average(bars)
    return preview(smoothed, order, rows).select(*SMOOTHED_COLUMNS)


def chart_data(bars: DataFrame, flags: DataFrame, **join_options) -> DataFrame:
    """Candlestick chart data per bar: position, time label, candle shape,
    scaled prices and volume, and the labels of flags matched to the bar."""
    indexed = B.with_bar_index(bars)
    shaped = B.with_scaled_prices(B.with_candle_shape(B.with_time_label(indexed)), **join_options)
    by_bar = B.flag_labels_by_bar(B.match_flags(flags, indexed))
    charted = null_safe_join(shaped, by_bar, [*SERIES, "bar_index"], "left")
    return charted.select(
        *SERIES, "bar_index", "bar_time", "received_at", "open", "high", "low", "close", "volume",
        "time_label", "direction", "body_low", "body_high", "bar_range",
        "y_open", "y_high", "y_low", "y_close", "volume_share", "flag_labels",
    )


def bar_chart_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data for every series of ``fx_bars`` with the flags of ``bar_flags``."""
    return chart_data(_bars(spark, tables_dir), _flags(spark, tables_dir))


def daily_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intraday bars rolled up to one candle per series and day."""
    return B.daily_bars(_bars(spark, tables_dir))


def bar_anomaly_detection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose close jumps unusually for their series, as labelled records for a chart."""
    return B.close_jumps(_bars(spark, tables_dir))


def flag_outcome_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the price did within a day or more after each bar flag."""
    return flag_outcomes(_flags(spark, tables_dir), _bars(spark, tables_dir))


def trend_turn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bars at which the trend of a series turns."""
    return trend_turns(_bars(spark, tables_dir))


# ---------------------------------------------------------------- TSV files

def bar_tsv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bars from the raw TSV lines of every file."""
    return scan_bar_lines(read_table(spark, tables_dir, "bar_tsv_lines"))


def smooth_tsv_bars(bars: DataFrame, n: int = 3) -> DataFrame:
    """Moving average of the close per file, ordered by time then line number."""
    smoothed = moving_average(bars, "close", ["src_file"], ["time", "line_no"], n=n, bucket=F.to_date("time"))
    return smoothed.select(*TSV_BAR_COLUMNS, "moving_avg")


def price_smoothing(spark: SparkSession, lines: DataFrame, output_dir: str, show=print) -> DataFrame:
    """Scan TSV bar lines, add the 3-bar moving average, save it as CSV files
    without a header (replacing ``output_dir``), show the first 20 rows in
    time order, and return the saved result read back."""
    smoothed = smooth_tsv_bars(scan_bar_lines(lines))
    write_csv(smoothed, output_dir)
    saved = read_csv(spark, output_dir, smoothed.schema)
    head = preview(saved, ["time", "src_file", "line_no"], PREVIEW_ROWS).collect()
    for row in head:
        show("\t".join("" if v is None else str(v) for v in row))
    return saved


def price_smoothing_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the price smoothing job over ``bar_tsv_lines``; the CSV output goes to
    ``output_dir`` or a fresh folder under the checkpoint folder."""
    out = output_dir or scratch_path(spark, "price_smoothing")
    return price_smoothing(spark, read_table(spark, tables_dir, "bar_tsv_lines"), out)


# ---------------------------------------------------------------- reference SQL

def _order_sql(prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c} ASC NULLS FIRST" for c in B.SERIES_ORDER)


_SERIES_SQL = "feed, symbol, timeframe"
_WINDOW_SQL = f"PARTITION BY {_SERIES_SQL} ORDER BY {_order_sql()}"

BARS_MOVING_AVERAGE_SQL = f"""
SELECT feed, symbol, timeframe, bar_time, received_at, close,
       avg(close) OVER ({_WINDOW_SQL} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM fx_bars
"""

SERIES_EXTENTS_SQL = f"""
SELECT feed, symbol, timeframe, count(*) AS bars,
       max(greatest(high, open, close)) AS max_price, min(least(low, open, close)) AS min_price,
       max(greatest(high, open, close)) - min(least(low, open, close)) AS price_range,
       max(volume) AS max_volume
FROM fx_bars GROUP BY {_SERIES_SQL}
"""

CANDLE_SHAPES_SQL = """
SELECT feed, symbol, timeframe, bar_time, received_at,
       CASE WHEN open IS NULL OR close IS NULL THEN NULL WHEN close > open THEN 'up' ELSE 'down' END AS direction,
       CASE WHEN open IS NULL OR close IS NULL THEN NULL ELSE least(open, close) END AS body_low,
       CASE WHEN open IS NULL OR close IS NULL THEN NULL ELSE greatest(open, close) END AS body_high,
       high - low AS bar_range
FROM fx_bars
"""


def _scaled(price: str) -> str:
    return f"CASE WHEN e.price_range = 0 THEN NULL ELSE (e.max_price - b.{price}) / e.price_range END"


SCALED_BARS_SQL = f"""
SELECT b.feed, b.symbol, b.timeframe, b.bar_time, b.received_at,
       {_scaled('open')} AS y_open, {_scaled('high')} AS y_high, {_scaled('low')} AS y_low, {_scaled('close')} AS y_close,
       CASE WHEN e.max_volume = 0 THEN NULL ELSE CAST(b.volume AS DOUBLE) / e.max_volume END AS volume_share
FROM fx_bars b JOIN ({SERIES_EXTENTS_SQL}) e USING ({_SERIES_SQL})
"""

_CURRENT_SQL = f"""
SELECT * FROM fx_bars QUALIFY row_number() OVER (
  PARTITION BY {_SERIES_SQL}, bar_time ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in B.SERIES_ORDER)}) = 1
"""

DAILY_BARS_SQL = f"""
WITH c AS (
  SELECT * REPLACE (CASE WHEN isfinite(open) THEN open END AS open, CASE WHEN isfinite(high) THEN high END AS high,
                    CASE WHEN isfinite(low) THEN low END AS low, CASE WHEN isfinite(close) THEN close END AS close)
  FROM ({_CURRENT_SQL})
)
SELECT feed, symbol, timeframe, CAST(bar_time AS DATE) AS bar_date,
       arg_min(open, bar_time) FILTER (open IS NOT NULL) AS open,
       max(greatest(high, open, close)) AS high, min(least(low, open, close)) AS low,
       arg_max(close, bar_time) FILTER (close IS NOT NULL) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM c GROUP BY ALL
"""

BAR_ANOMALY_DETECTION_SQL = f"""
WITH m AS (
  SELECT *, close - lag(close) OVER (PARTITION BY {_SERIES_SQL} ORDER BY bar_time) AS change
  FROM ({_CURRENT_SQL}) WHERE isfinite(close)
), s AS (
  SELECT {_SERIES_SQL}, avg(change) AS mean, CASE WHEN min(change) = max(change) THEN 0 ELSE stddev_pop(change) END AS sd
  FROM m GROUP BY ALL
), z AS (
  SELECT m.*, CASE WHEN sd > 0 THEN (change - mean) / sd ELSE 0 END AS zscore
  FROM m JOIN s USING ({_SERIES_SQL}) WHERE change IS NOT NULL
)
SELECT feed, symbol, timeframe, bar_time,
       struct_pack(time := bar_time, open := open, high := high, low := low, close := close, volume := volume) AS data,
       change, zscore, ['Z-Score Anomaly'] AS anomaly_types,
       printf('The close moved by %.5f (z-score: %.2f), which is unusual for this series.', change, zscore) AS reason
FROM z WHERE abs(zscore) > 3
"""

_INDEXED_SQL = f"SELECT *, CAST(row_number() OVER ({_WINDOW_SQL}) - 1 AS BIGINT) AS bar_index FROM fx_bars"
_LABEL_SQL = "CASE WHEN bar_index % 5 = 0 THEN strftime(bar_time, '%Y-%m-%dT%H:%M') END"

BAR_INDEX_LABELS_SQL = f"""
SELECT feed, symbol, timeframe, bar_time, received_at, bar_index, {_LABEL_SQL} AS time_label
FROM ({_INDEXED_SQL})
"""

_BAR_MATCH_SQL = " AND ".join(
    [f"f.{c} = b.{c}" for c in B.SERIES]
    + ["f.bar_time IS NOT DISTINCT FROM b.bar_time"]
    + [f"f.{c} IS NOT DISTINCT FROM b.{c}" for c in B.BAR_VALUES]
)
_FLAGS_SQL = (
    "SELECT flag_id, feed, symbol, timeframe, bar.time AS bar_time, "
    + ", ".join(f"bar.{c} AS {c}" for c in B.BAR_VALUES)
    + ", anomaly_types FROM bar_flags"
)

FLAG_BAR_MATCH_SQL = f"""
SELECT f.flag_id, f.feed, f.symbol, f.timeframe, min(b.bar_index) AS bar_index,
       coalesce(array_to_string(any_value(f.anomaly_types), ','), '') AS labels
FROM ({_FLAGS_SQL}) f JOIN ({_INDEXED_SQL}) b ON {_BAR_MATCH_SQL}
GROUP BY f.flag_id, f.feed, f.symbol, f.timeframe
"""

UNMATCHED_BAR_FLAGS_SQL = f"""
SELECT f.flag_id, f.feed, f.symbol, f.timeframe, f.bar_time, f.anomaly_types
FROM ({_FLAGS_SQL}) f WHERE NOT EXISTS (SELECT 1 FROM fx_bars b WHERE {_BAR_MATCH_SQL})
"""

SMOOTHED_BARS_PREVIEW_SQL = f"""
SELECT feed, symbol, timeframe, bar_time, received_at, close, moving_avg FROM (
  SELECT *, avg(close) OVER ({_WINDOW_SQL} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg FROM fx_bars
) ORDER BY bar_time ASC NULLS FIRST, feed ASC NULLS FIRST, symbol ASC NULLS FIRST, timeframe ASC NULLS FIRST,
  {', '.join(f'{c} ASC NULLS FIRST' for c in B.SERIES_ORDER[1:])}
LIMIT 20
"""

BAR_CHART_DATA_SQL = f"""
WITH b AS ({_INDEXED_SQL}),
e AS ({SERIES_EXTENTS_SQL}),
m AS ({FLAG_BAR_MATCH_SQL}),
g AS (SELECT feed, symbol, timeframe, bar_index, list(labels ORDER BY flag_id) AS flag_labels
      FROM m GROUP BY feed, symbol, timeframe, bar_index)
SELECT b.feed, b.symbol, b.timeframe, b.bar_index, b.bar_time, b.received_at,
       b.open, b.high, b.low, b.close, b.volume,
       CASE WHEN b.bar_index % 5 = 0 THEN strftime(b.bar_time, '%Y-%m-%dT%H:%M') END AS time_label,
       CASE WHEN b.open IS NULL OR b.close IS NULL THEN NULL WHEN b.close > b.open THEN 'up' ELSE 'down' END AS direction,
       CASE WHEN b.open IS NULL OR b.close IS NULL THEN NULL ELSE least(b.open, b.close) END AS body_low,
       CASE WHEN b.open IS NULL OR b.close IS NULL THEN NULL ELSE greatest(b.open, b.close) END AS body_high,
       b.high - b.low AS bar_range,
       {_scaled('open')} AS y_open, {_scaled('high')} AS y_high, {_scaled('low')} AS y_low, {_scaled('close')} AS y_close,
       CASE WHEN e.max_volume = 0 THEN NULL ELSE CAST(b.volume AS DOUBLE) / e.max_volume END AS volume_share,
       g.flag_labels
FROM b JOIN e USING ({_SERIES_SQL})
LEFT JOIN g ON b.feed = g.feed AND b.symbol = g.symbol AND b.timeframe = g.timeframe AND b.bar_index = g.bar_index
"""


def _bar_tsv_scan_sql() -> str:
    dotted = r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]$"
    iso = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
    time = (
        f"CASE WHEN regexp_matches(f[1], '{dotted}') THEN try_strptime(f[1], '%Y.%m.%d %H:%M') "
        f"WHEN regexp_matches(f[1], '{iso}') THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END"
    )
    prices = ", ".join(f"{q.finite_decimal(f'f[{i}]')} AS {c}" for i, c in enumerate(["open", "high", "low", "close"], start=2))
    volume = "CASE WHEN regexp_matches(f[6], '^[+-]?[0-9]+$') THEN TRY_CAST(f[6] AS INTEGER) END"
    return f"""
WITH l AS (SELECT src_file, line_no, regexp_replace(line, '\\r$', '') AS t FROM bar_tsv_lines),
h AS (SELECT src_file, t AS header FROM l WHERE line_no = 1),
d AS (
  SELECT l.src_file, l.line_no, string_split(l.t, chr(9)) AS f
  FROM l LEFT JOIN h USING (src_file)
  WHERE l.line_no <> 1 AND NOT regexp_matches(l.t, '^{q.WS}*$') AND (h.header IS NULL OR l.t <> h.header)
), ty AS (SELECT src_file, line_no, {time} AS time, {prices}, {volume} AS volume FROM d)
SELECT * FROM ty WHERE time IS NOT NULL
"""


BAR_TSV_SCAN_SQL = _bar_tsv_scan_sql()

PRICE_SMOOTHING_SQL = f"""
SELECT *, avg(close) OVER (PARTITION BY src_file ORDER BY time, line_no ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM ({BAR_TSV_SCAN_SQL})
"""

FLAG_OUTCOME_SQL = f"""
WITH c AS (SELECT * FROM ({_CURRENT_SQL}) WHERE isfinite(close)),
f AS (SELECT flag_id, feed, symbol, timeframe, anomaly_types, bar.time AS time, bar.time + INTERVAL 24 HOURS AS after FROM bar_flags),
b AS (
  SELECT f.*, c.bar_time AS base_time, c.close AS base_close FROM f ASOF LEFT JOIN c
  ON f.feed = c.feed AND f.symbol = c.symbol AND f.timeframe = c.timeframe AND f.time >= c.bar_time
)
SELECT flag_id, b.feed, b.symbol, b.timeframe, anomaly_types, base_time, base_close, c.bar_time AS later_time, c.close AS later_close,
       CASE WHEN base_close <> 0 THEN (c.close - base_close) / base_close END AS price_move
FROM b ASOF LEFT JOIN c ON b.feed = c.feed AND b.symbol = c.symbol AND b.timeframe = c.timeframe AND b.after <= c.bar_time
"""

# One step per bar, as the rule is written.
TREND_TURN_SQL = f"""
WITH RECURSIVE c AS (
  SELECT {_SERIES_SQL}, bar_time, close, row_number() OVER (PARTITION BY {_SERIES_SQL} ORDER BY bar_time) AS n FROM ({_CURRENT_SQL}) WHERE isfinite(close)
), a AS (
  SELECT *, close AS fast_avg, close AS slow_avg FROM c WHERE n = 1
  UNION ALL
  SELECT c.*, fast_avg + 2 / 13 * (c.close - fast_avg), slow_avg + 2 / 27 * (c.close - slow_avg) FROM a JOIN c
  ON a.feed = c.feed AND a.symbol = c.symbol AND a.timeframe = c.timeframe AND c.n = a.n + 1
), t AS (
  SELECT *, CASE WHEN fast_avg > slow_avg THEN 'up' ELSE 'down' END AS trend FROM a WHERE abs(fast_avg - slow_avg) > 1e-9 * abs(slow_avg)
)
SELECT {_SERIES_SQL}, bar_time, trend, close, fast_avg, slow_avg FROM t
QUALIFY trend <> lag(trend) OVER (PARTITION BY {_SERIES_SQL} ORDER BY bar_time)
"""
