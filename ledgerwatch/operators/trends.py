"""What prices did over time: outcomes of bar flags and turns of a series' trend.

Both look along a whole series. As elsewhere, each day is sorted on its own
and takes over what it needs from a summary of the days before.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.bars import SERIES, current_bars, day_bucket
from ledgerwatch.operators.series import last_known, with_previous

OUTCOME_AFTER = "INTERVAL 24 HOURS"

#: Weight of the newest close in the fast and the slow average: 2 / (number of bars + 1) for 12 and 26 bars.
FAST_WEIGHT, SLOW_WEIGHT = 2 / 13, 2 / 27
#: Averages closer than this share of the slow one show no trend.
LEVEL_SHARE = 1e-9

#: Rows of a day whose weights are summed at once; their powers stay far below the largest double.
PART_ROWS = 500


def closed_bars(bars: DataFrame) -> DataFrame:
    """The current bars (see :func:`~ledgerwatch.operators.bars.current_bars`) with a finite close."""
    return current_bars(bars).filter(F.abs("close") < float("inf"))


def flag_outcomes(flags: DataFrame, bars: DataFrame, after: str = OUTCOME_AFTER) -> DataFrame:
    """The close at each flag and the first one at least ``after`` later, with the relative move between them.

    The close at a flag is that of the last bar at or before the flagged bar's
    time, whether or not the flagged bar exists. What is missing is NULL; the move also after a close of 0.
    Flags and bars are sorted together, so no flag is compared with all bars of its series.
    """
    closes = closed_bars(bars).select(*SERIES, F.col("bar_time").alias("time"), F.struct(F.col("bar_time").alias("time"), "close").alias("bar"))
    given = flags.select(*SERIES, F.struct("flag_id", "anomaly_types", F.col("bar.time").alias("time")).alias("flag"))

    def beside(rows: DataFrame, out: str, following: bool) -> DataFrame:
        both = rows.unionByName(closes, allowMissingColumns=True)
        return last_known(both, "bar", SERIES, "time", F.to_date("time"), out, following).filter(F.col("flag").isNotNull()).drop("bar")

    timed = given.filter(F.col("flag.time").isNotNull())
    based = beside(timed.withColumn("time", F.col("flag.time")), "base", following=False)
    found = beside(based.withColumn("time", F.col("flag.time") + F.expr(after)), "later", following=True)
    found = found.unionByName(given.filter(F.col("flag.time").isNull()), allowMissingColumns=True)
    base, later = F.col("base.close"), F.col("later.close")
    return found.select(
        "flag.flag_id", *SERIES, "flag.anomaly_types", F.col("base.time").alias("base_time"), base.alias("base_close"),
        F.col("later.time").alias("later_time"), later.alias("later_close"), F.try_divide(later - base, base).alias("price_move"))


def exponential_averages(df: DataFrame, value: str, keys: Sequence[str], order: str, weights: Mapping[str, float]) -> DataFrame:
    """Append one exponential average of ``value`` per entry of ``weights``.

    An average starts at the series' first value and then moves by its weight
    times the distance to each next one. ``keys`` and ``value`` must not be NULL and ``order``, a time, must
    be unique in a series.

    The average after some rows is a sum over these rows plus a part of what
    it was before. Parts of a day are summed on their own; one row per part then hands the average on.
    """
    columns, day = df.columns, Window.partitionBy(*keys, "_day").orderBy(order)
    rows = df.withColumn("_day", F.to_date(order)).withColumn("_place", F.row_number().over(day) - 1)
    rows = rows.withColumn("_part", F.floor(F.col("_place") / PART_ROWS)).withColumn("_n", F.col("_place") % PART_ROWS + 1)
    so_far = Window.partitionBy(*keys, "_day", "_part").orderBy(order)
    for name, weight in weights.items():
        rows = rows.withColumn(f"_{name}", F.sum(weight * F.col(value) * F.pow(F.lit(1 - weight), -F.col("_n"))).over(so_far) * F.pow(F.lit(1 - weight), F.col("_n")))

    ends = F.struct("_day", "_part", "_n", *[f"_{name}" for name in weights])
    parts = rows.groupBy(*keys, "_day", "_part").agg(F.max(ends).alias("end"), F.min_by(value, order).alias("first"))
    series = parts.groupBy(*keys).agg(F.sort_array(F.collect_list("end")).alias("ends"), F.min_by("first", F.struct("_day", "_part")).alias("first"))

    def starts(name: str, weight: float):
        """What the average was before each part."""
        handed = F.aggregate("ends", F.array("first"), lambda before, end: F.concat(
            before, F.array(F.element_at(before, -1) * F.pow(F.lit(1 - weight), end["_n"]) + end[f"_{name}"])))
        return F.slice(handed, F.lit(1), F.size("ends")).alias(name)

    before = series.select(*keys, F.inline(F.arrays_zip(F.col("ends"), *[starts(name, weight) for name, weight in weights.items()])))
    before = before.select(*keys, "ends._day", "ends._part", *[F.col(name).alias(f"_{name}_before") for name in weights])
    joined = rows.join(before, [*keys, "_day", "_part"])
    return joined.select(*columns, *[
        (F.col(f"_{name}_before") * F.pow(F.lit(1 - weight), F.col("_n")) + F.col(f"_{name}")).alias(name) for name, weight in weights.items()])


def trend_turns(bars: DataFrame, fast: float = FAST_WEIGHT, slow: float = SLOW_WEIGHT) -> DataFrame:
    """The bars at which the fast average of the close crosses the slow one, with the new ``trend``.

    A bar at which both are level keeps the trend of the bar before. A series' first trend is no turn.
    """
    closes = closed_bars(bars).select(*SERIES, "bar_time", "close")
    averages = exponential_averages(closes, "close", SERIES, "bar_time", {"fast_avg": fast, "slow_avg": slow})
    lead = F.col("fast_avg") - F.col("slow_avg")
    clear = averages.withColumn("trend", F.when(lead > 0, "up").otherwise("down")).filter(F.abs(lead) > LEVEL_SHARE * F.abs("slow_avg"))
    return with_previous(clear, ["trend"], SERIES, ["bar_time"], day_bucket()).filter(F.col("trend") != F.col("previous.trend")).select(
        *SERIES, "bar_time", "trend", "close", "fast_avg", "slow_avg")
