"""Price-bar analytics for candlestick charts.

A series is (feed, symbol, timeframe). Its order is bar time, then arrival
time, then the bar's values, NULLs first, so repeated and revised bars have a
fixed place. Series extents are grouped aggregations; per-bar figures attach
them with the skew-safe lookup join; positions use the bucketed series
window (the bar's day is the bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.joins import lookup_join, null_safe_join
from ledgerwatch.operators.rules import Z_SCORE_LABEL
from ledgerwatch.operators.scoring import with_group_stats, with_zscore
from ledgerwatch.operators.series import moving_average, series_positions, with_previous

SERIES = ["feed", "symbol", "timeframe"]
BAR_VALUES = ["open", "high", "low", "close", "volume"]
SERIES_ORDER = ["bar_time", "received_at", *BAR_VALUES]
LABEL_EVERY = 5
TIME_LABEL_FORMAT = "yyyy-MM-dd'T'HH:mm"


def day_bucket(time: str = "bar_time") -> Column:
    """The calendar day of a wall-clock time: a bucket that follows time order."""
    return F.to_date(F.col(time))


def series_extents(bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Per series: bar count, highest and lowest price, their range, largest volume.

    NULL prices are skipped; an extent is NULL only when all its inputs are.
    """
    return bars.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("bars"),
        F.max(F.greatest("high", "open", "close")).alias("max_price"),
        F.min(F.least("low", "open", "close")).alias("min_price"),
        F.max("volume").alias("max_volume"),
    ).select(*keys, "bars", "max_price", "min_price",
             (F.col("max_price") - F.col("min_price")).alias("price_range"), "max_volume")


def with_candle_shape(bars: DataFrame) -> DataFrame:
    """Add ``direction`` ('up' only if close > open), ``body_low``, ``body_high``
    and ``bar_range`` (high - low, kept even when negative)."""
    o, c = F.col("open"), F.col("close")
    missing = o.isNull() | c.isNull()
    return (
        bars.withColumn("direction", F.when(missing, F.lit(None).cast("string")).when(c > o, "up").otherwise("down"))
        .withColumn("body_low", F.when(~missing, F.least(o, c)))
        .withColumn("body_high", F.when(~missing, F.greatest(o, c)))
        .withColumn("bar_range", F.col("high") - F.col("low"))
    )


def with_scaled_prices(bars: DataFrame, extents: DataFrame | None = None,
                       keys: Sequence[str] = SERIES, **join_options) -> DataFrame:
    """Add ``y_open``..``y_close`` = (max_price - price) / price_range (0 at the
    series high, 1 at its low) and ``volume_share`` = volume / max_volume.

    A value is NULL when its input is NULL or its divisor is 0 or NULL.
    """
    if extents is None:
        extents = series_extents(bars, keys)
    ext = extents.select(*keys, "bars", F.col("max_price").alias("_max_price"),
                         F.col("price_range").alias("_price_range"), F.col("max_volume").alias("_max_volume"))
    joined = lookup_join(bars, ext, keys, how="left", **join_options).drop("bars")
    for name in ("open", "high", "low", "close"):
        joined = joined.withColumn(f"y_{name}", F.try_divide(F.col("_max_price") - F.col(name), F.col("_price_range")))
    joined = joined.withColumn("volume_share", F.try_divide(F.col("volume").cast("double"), F.col("_max_volume").cast("double")))
    return joined.drop("_max_price", "_price_range", "_max_volume")


def with_bar_index(bars: DataFrame, keys: Sequence[str] = SERIES, order: Sequence[str] = SERIES_ORDER,
                   time: str = "bar_time", out: str = "bar_index") -> DataFrame:
    """Add the 0-based position of each bar in its series order."""
    return series_positions(bars, keys, order, bucket=day_bucket(time), out=out)


def with_time_label(bars: DataFrame, index: str = "bar_index", time: str = "bar_time") -> DataFrame:
    """Add ``time_label`` (``yyyy-MM-ddTHH:mm``) on every fifth bar, NULL elsewhere."""
    return bars.withColumn(
        "time_label",
        F.when(F.col(index) % LABEL_EVERY == 0, F.date_format(F.col(time), TIME_LABEL_FORMAT)),
    )


def with_moving_average(bars: DataFrame, n: int = 3, keys: Sequence[str] = SERIES,
                        order: Sequence[str] = SERIES_ORDER, time: str = "bar_time") -> DataFrame:
    """Add ``moving_avg`` of the close over each bar and the ``n - 1`` before it."""
    return moving_average(bars, "close", keys, order, n=n, bucket=day_bucket(time))


def flag_keys(flags: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Flags with their bar struct spread into bar columns."""
    return flags.select(
        "flag_id", *keys,
        F.col("bar.time").alias("bar_time"),
        *[F.col(f"bar.{c}").alias(c) for c in BAR_VALUES],
        "anomaly_types",
    )


def first_bar_positions(indexed_bars: DataFrame, keys: Sequence[str] = SERIES, index: str = "bar_index") -> DataFrame:
    """The smallest position of every distinct bar (copies collapse here)."""
    return indexed_bars.groupBy(*keys, "bar_time", *BAR_VALUES).agg(F.min(index).alias(index))


def match_flags(flags: DataFrame, indexed_bars: DataFrame, keys: Sequence[str] = SERIES,
                index: str = "bar_index") -> DataFrame:
    """Place each flag on the first bar of its series equal in every field
    (NULL matching NULL); flags without such a bar are dropped.

    Returns ``flag_id``, the series keys, ``bar_index`` and ``labels`` (the
    flag's types joined by ',', '' for NULL or empty).
    """
    fk = flag_keys(flags, keys)
    match_keys = [*keys, "bar_time", *BAR_VALUES]
    # Flags are few; keep only bars some flag could match before grouping them.
    candidates = null_safe_join(indexed_bars, fk.select(*match_keys).distinct(), match_keys, "left_semi")
    positions = first_bar_positions(candidates, keys, index)
    matched = null_safe_join(fk, positions, match_keys, "inner")
    return matched.select(
        "flag_id", *keys, index, F.coalesce(F.array_join("anomaly_types", ","), F.lit("")).alias("labels")
    )


def unmatched_flags(flags: DataFrame, bars: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Flags equal to no bar of their series, with the flag's bar time and types."""
    fk = flag_keys(flags, keys)
    match_keys = [*keys, "bar_time", *BAR_VALUES]
    # Only bars equal to some flag matter; find those first, then the flags left over.
    found = null_safe_join(bars.select(*match_keys), fk.select(*match_keys).distinct(), match_keys, "left_semi")
    missing = null_safe_join(fk, found.distinct(), match_keys, "left_anti")
    return missing.select("flag_id", *keys, "bar_time", "anomaly_types")


def flag_labels_by_bar(matched: DataFrame, keys: Sequence[str] = SERIES, index: str = "bar_index") -> DataFrame:
    """Per (series, bar position): the matched flags' labels in flag_id order."""
    return matched.groupBy(*keys, index).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(F.col("flag_id").alias("id"), F.col("labels").alias("l")))),
            lambda e: e["l"],
        ).alias("flag_labels")
    )


def current_bars(bars: DataFrame) -> DataFrame:
    """The last row, in series order, of every series and bar time: repeats and replaced revisions go."""
    last = F.max(F.struct(*SERIES_ORDER[1:])).alias("_last")
    return bars.groupBy(*SERIES, "bar_time").agg(last).select(*SERIES, "bar_time", "_last.*")


def _finite(c: str) -> Column:
    return F.when(F.abs(F.col(c)) < float("inf"), F.col(c))


def daily_bars(bars: DataFrame) -> DataFrame:
    """One candle per series and calendar day, from the day's current bars.

    NULL and non-finite prices are skipped; a value is NULL only when the day
    has none.
    """
    prices = current_bars(bars).withColumns({c: _finite(c) for c in ("open", "high", "low", "close")})
    time_of = lambda price: F.when(F.col(price).isNotNull(), F.col("bar_time"))
    return prices.groupBy(*SERIES, day_bucket().alias("bar_date")).agg(
        F.min_by("open", time_of("open")).alias("open"),
        F.max(F.greatest("high", "open", "close")).alias("high"),
        F.min(F.least("low", "open", "close")).alias("low"),
        F.max_by("close", time_of("close")).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )


def close_jumps(bars: DataFrame, z_threshold: float = 3.0, **join_options) -> DataFrame:
    """Bars whose close moved unusually far from the close before, for their series.

    The change is scored against the mean and population deviation of all
    changes of the series. Bars without a finite close take no part.
    """
    closed = current_bars(bars).filter(_finite("close").isNotNull())
    moves = with_previous(closed, ["close"], SERIES, ["bar_time"], day_bucket())
    moves = moves.withColumn("change", F.col("close") - F.col("previous.close")).filter(F.col("change").isNotNull())
    scored = with_zscore(with_group_stats(moves, SERIES, "change", ddof=0, **join_options), "change")
    return scored.filter(F.abs("zscore") > z_threshold).select(
        *SERIES, "bar_time", F.struct(F.col("bar_time").alias("time"), *BAR_VALUES).alias("data"), "change", "zscore",
        F.array(F.lit(Z_SCORE_LABEL)).alias("anomaly_types"),
        F.format_string("The close moved by %.5f (z-score: %.2f), which is unusual for this series.", "change", "zscore").alias("reason"),
    )
