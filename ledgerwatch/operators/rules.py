"""Anomaly rules, labels and reason text.

Two rules flag a scored transaction: the z-score rule (``|z| > 3``, two-sided)
and the high-amount rule (``amount > 50000``, one-sided). A flagged row gets
its labels in rule order and one sentence per rule, joined by ``"; "``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Z_SCORE_LABEL = "Z-Score Anomaly"
HIGH_AMOUNT_LABEL = "High Amount"

DEFAULT_Z_THRESHOLD = 3.0
DEFAULT_AMOUNT_THRESHOLD = 50000.0

# Reason sentences, with the amount and the z-score filled in.
Z_REASON = ("Transaction amount ", " (z-score: ", ") is unusual.")
AMOUNT_REASON = ("Transaction amount ", " exceeds threshold.")

#: Leeway for rounding, as a share of a number.
ROUNDING = 1e-9

_Z_FLAG = "_z_flag"
_AMOUNT_FLAG = "_amount_flag"


def amount_text(amount: Column) -> Column:
    """The amount as the detectors print it: its shortest decimal that reads back
    as the same number, e.g. ``100.0``, ``-114.15``, ``1.23456789E7``, ``5.0E-4``.

    That is the JVM's text for a double, but for some numbers in exponent form,
    to which the JVM gives more digits than they need: 2e23 is
    ``1.9999999999999998E23`` there. These are rounded to 15, 16 or 17 digits, the first that suffices.
    """
    text = amount.cast("string")
    mantissa, exponent = F.substring_index(text, "E", 1).try_cast("decimal(20,18)"), F.substring_index(text, "E", -1).try_cast("int")

    def rounded(places: int) -> Column:
        short = F.round(mantissa, places)
        carried = F.abs(short) >= 10
        digits = F.when(carried, F.when(short > 0, "1.0").otherwise("-1.0")).otherwise(
            F.regexp_replace(short.cast("string"), r"(\.[0-9]+?)0+$", "$1"))
        candidate = F.concat(digits, F.lit("E"), (exponent + carried.cast("int")).cast("string"))
        return F.when(candidate.try_cast("double") == amount, candidate)

    return F.when(text.contains("E"), F.coalesce(rounded(14), rounded(15), rounded(16), text)).otherwise(text)


def zscore_text(z: Column, style: str) -> Column:
    """``"absolute"``: |z| rounded half-even to 2 places with thousands grouping.
    ``"signed"``: z rounded half-up to 2 places, no grouping."""
    if style == "absolute":
        return F.format_number(F.abs(z), 2)
    if style == "signed":
        return F.format_string("%.2f", z)
    raise ValueError("reason style must be 'absolute' or 'signed'")


def flagged(zscore: Column, amount: str = "amount", z_threshold: float = DEFAULT_Z_THRESHOLD,
            amount_threshold: float = DEFAULT_AMOUNT_THRESHOLD) -> Column:
    """Whether either rule fires."""
    return (F.abs(zscore) > F.lit(z_threshold)) | (F.col(amount) > F.lit(amount_threshold))


def amount_cell(amount: Column) -> Column:
    """The whole number of the range that an amount lies in: two ranges for each doubling, in ascending order."""
    return (F.signum(amount) * F.floor(2 * F.log2(1 + F.abs(amount)))).cast("int")


def flagged_cells(z_threshold: float = DEFAULT_Z_THRESHOLD, amount_threshold: float = DEFAULT_AMOUNT_THRESHOLD) -> Column:
    """Every :func:`amount_cell` in which a group may have flagged amounts, from its ``mean``, ``stddev``, ``lowest`` and ``highest``.

    Most groups have few or none. Limits that are no numbers, as sums of huge amounts give, exclude nothing.
    """
    mean, sd, lowest, highest, infinite = F.col("mean"), F.col("stddev"), F.col("lowest"), F.col("highest"), F.lit(float("inf"))
    reach = F.lit(z_threshold) * F.when(sd > 0, sd - ROUNDING * sd).otherwise(infinite)
    leeway = ROUNDING * F.abs(mean)
    above = F.least(F.nanvl(mean + reach - leeway, -infinite), F.lit(float(amount_threshold)))
    below = F.nanvl(mean - reach + leeway, infinite)
    high = F.when(highest >= above, F.sequence(amount_cell(F.greatest(above, lowest)), amount_cell(highest)))
    low = F.when(lowest <= below, F.sequence(amount_cell(lowest), amount_cell(F.least(below, highest))))
    none = F.array().cast("array<int>")
    return F.concat(F.coalesce(high, none), F.coalesce(low, none))


def with_rule_flags(df: DataFrame, zscore: str = "zscore", amount: str = "amount",
                    z_threshold: float = DEFAULT_Z_THRESHOLD,
                    amount_threshold: float = DEFAULT_AMOUNT_THRESHOLD) -> DataFrame:
    return df.withColumn(_Z_FLAG, F.abs(F.col(zscore)) > F.lit(z_threshold)).withColumn(
        _AMOUNT_FLAG, F.col(amount) > F.lit(amount_threshold)
    )


def labels() -> Column:
    """Labels of the rules that fired, z-score first; empty when none did."""
    return F.array_compact(
        F.array(
            F.when(F.col(_Z_FLAG), F.lit(Z_SCORE_LABEL)),
            F.when(F.col(_AMOUNT_FLAG), F.lit(HIGH_AMOUNT_LABEL)),
        )
    )


def reason(zscore: str = "zscore", amount: str = "amount", style: str = "absolute") -> Column:
    a = amount_text(F.col(amount))
    z_sentence = F.concat(F.lit(Z_REASON[0]), a, F.lit(Z_REASON[1]), zscore_text(F.col(zscore), style), F.lit(Z_REASON[2]))
    amount_sentence = F.concat(F.lit(AMOUNT_REASON[0]), a, F.lit(AMOUNT_REASON[1]))
    return F.concat_ws("; ", F.when(F.col(_Z_FLAG), z_sentence), F.when(F.col(_AMOUNT_FLAG), amount_sentence))


def classify(df: DataFrame, zscore: str = "zscore", amount: str = "amount", style: str = "absolute",
             z_threshold: float = DEFAULT_Z_THRESHOLD,
             amount_threshold: float = DEFAULT_AMOUNT_THRESHOLD) -> DataFrame:
    """Keep rows flagged by either rule and add ``anomaly_types`` and ``reason``.

    The filter runs after scoring, so it never changes the statistics.
    """
    flagged = with_rule_flags(df, zscore, amount, z_threshold, amount_threshold)
    flagged = flagged.filter(F.col(_Z_FLAG) | F.col(_AMOUNT_FLAG))
    return flagged.withColumn("anomaly_types", labels()).withColumn(
        "reason", reason(zscore, amount, style)
    ).drop(_Z_FLAG, _AMOUNT_FLAG)

