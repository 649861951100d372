"""Per-group statistics and z-scores.

Transactions are scored against the mean and standard deviation of their
group (an account, or a file and account). Two strategies give the same
numbers:

* ``"join"`` (default): aggregate each group once - Spark combines partial
  aggregates before the shuffle, so even a group holding a third of all rows
  costs one small row per task - and attach the statistics to the rows with
  :func:`~ledgerwatch.operators.joins.lookup_join` (broadcast when the
  statistics are small, salted shuffle otherwise).
* ``"window"``: a window partitioned by the group - the straightforward plan,
  but all rows of a group are sorted in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions import clean_amount
from ledgerwatch.functions._util import ColumnOrName, as_col
from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.operators.rules import amount_cell
from ledgerwatch.session import materialize

GROUP = "_group"


def account_group(c: ColumnOrName) -> Column:
    """Account key for grouping: the exact text, with NULL and '' pooled as NULL."""
    return F.nullif(as_col(c), F.lit(""))



def drop_invalid_amounts(df: DataFrame, amount: str = "amount") -> DataFrame:
    """Keep rows whose amount is a finite number (text amounts are cleaned first)."""
    if dict(df.dtypes)[amount] == "string":
        df = df.withColumn(amount, clean_amount(amount))
    return df.filter(F.col(amount).isNotNull())


def deviation(value: Column, ddof: int, over: Callable[[Column], Column] = lambda aggregate: aggregate) -> Column:
    """Sample (``ddof=1``) or population (``ddof=0``) deviation of a group.

    It is exactly 0 for equal values. Merging the partial results of several
    tasks leaves a rounding error there, which would turn the tiny distance of
    such a value from the mean into a large z-score. ``over`` makes each
    aggregate a window expression.
    """
    if ddof not in (0, 1):
        raise ValueError("ddof must be 0 (population) or 1 (sample)")
    spread = F.stddev_samp(value) if ddof else F.stddev_pop(value)
    equal = (over(F.min(value)) == over(F.max(value))) & (over(F.count(value)) > ddof)
    return F.when(equal, F.lit(0.0)).otherwise(over(spread))


def group_stats(df: DataFrame, keys: Sequence[str], value: str = "amount", ddof: int = 1, *more: Column) -> DataFrame:
    """One row per group: ``n``, ``mean`` and ``stddev`` of ``value``, and ``more`` aggregates.

    ``ddof=1`` gives the sample deviation (NULL for a one-row group), ``ddof=0``
    the population deviation (0 for a one-row group).
    """
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), deviation(v, ddof).alias("stddev"), *more
    )


def with_group_stats(df: DataFrame, keys: Sequence[str], value: str = "amount", ddof: int = 1,
                     strategy: str = "join", **join_options) -> DataFrame:
    """Add the group's ``mean`` and ``stddev`` of ``value`` to every row."""
    keys = list(keys)
    if strategy == "window":
        w = Window.partitionBy(*keys)
        v = F.col(value)
        return df.withColumn("mean", F.avg(v).over(w)).withColumn("stddev", deviation(v, ddof, lambda aggregate: aggregate.over(w)))
    if strategy != "join":
        raise ValueError("strategy must be 'join' or 'window'")
    stats = group_stats(df, keys, value, ddof)
    joined = lookup_join(df, stats, keys, how="inner", **join_options)
    return joined.drop("n")


def zscore(value: ColumnOrName = "amount", mean: ColumnOrName = "mean", stddev: ColumnOrName = "stddev") -> Column:
    """Signed z-score ``(value - mean) / stddev``; 0 when the deviation is 0 or NULL."""
    sd = as_col(stddev)
    return F.when(sd > 0, (as_col(value) - as_col(mean)) / sd).otherwise(F.lit(0.0))


def with_zscore(df: DataFrame, value: str = "amount", out: str = "zscore") -> DataFrame:
    return df.withColumn(out, zscore(value))


SCORED = "_scored"
CELLS = "_cells"


def score_transactions(df: DataFrame, account: str = "account_id", amount: str = "amount",
                       ddof: int = 1, partition_keys: Sequence[str] = (), strategy: str = "join",
                       cells: Column | None = None, **join_options) -> DataFrame:
    """Keep rows with a usable amount and add ``mean``, ``stddev`` and signed ``zscore``.

    Groups are ``partition_keys`` (for example the source file) plus the pooled
    account key; repeated rows all count. With the join strategy, rows without
    a usable amount are not filtered out beforehand: they carry a false
    validity key, match no statistics row and drop out of the join. A filter
    on the parsed amount would be pushed below the parsing projection and make
    Spark parse every amount twice.

    Where ``keep`` (see :func:`~ledgerwatch.operators.joins.lookup_join`) leaves
    few rows, ``cells`` lists the amount cells of a group in which it may hold,
    such as :func:`~ledgerwatch.operators.rules.flagged_cells`.
    """
    rows = df
    if dict(df.dtypes)[amount] == "string":
        rows = rows.withColumn(amount, clean_amount(amount))
    rows = rows.withColumn(GROUP, account_group(account))
    keys = [*partition_keys, GROUP]
    if strategy == "window":
        valid = rows.filter(F.col(amount).isNotNull())
        return with_zscore(with_group_stats(valid, keys, amount, ddof, strategy), amount).drop(GROUP)
    rows = rows.withColumn(SCORED, F.col(amount).isNotNull())
    extremes = [F.min(amount).alias("lowest"), F.max(amount).alias("highest")]
    stats = group_stats(rows, keys, amount, ddof, *extremes).filter(F.col("n") > 0).withColumn(SCORED, F.col("n") > 0)
    if cells is not None:
        stats = stats.withColumn(CELLS, cells)
        join_options["cells"] = (amount_cell(F.col(amount)), CELLS)
    stats = stats.drop("lowest", "highest")
    scored = lookup_join(rows, stats, [*keys, SCORED], how="inner", **join_options)
    return with_zscore(scored.drop("n", SCORED), amount).drop(GROUP)


def file_checked_stats(typed: DataFrame, bad: Column, line: str, file: str = "src_file",
                       account: str = "account_id", value: str = "amount", ddof: int = 0) -> tuple[DataFrame, DataFrame]:
    """Validate whole files and profile their accounts in one aggregation.

    ``typed`` holds one row per data line; ``bad`` marks lines that reject
    their file. Returns ``(files, stats)``: ``files`` has one row per file
    (``rows``, ``first_bad_line``, ``accepted``); ``stats`` has ``n``,
    ``mean`` and ``stddev`` per (file, pooled account) of accepted files only.
    Both come from a single grouped pass, written to the checkpoint folder.
    """
    good_value = F.when(~bad, F.col(value))
    per_group = typed.withColumn(GROUP, account_group(account)).groupBy(file, GROUP).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.when(bad, F.col(line))).alias("first_bad_line"),
        F.count(good_value).alias("n"),
        F.avg(good_value).alias("mean"),
        deviation(good_value, ddof).alias("stddev"),
    )
    per_group = materialize(per_group)
    files = per_group.groupBy(file).agg(
        F.sum("rows").cast("long").alias("rows"), F.min("first_bad_line").cast("long").alias("first_bad_line")
    ).withColumn("accepted", F.col("first_bad_line").isNull())
    accepted = files.filter(F.col("accepted")).select(file)
    stats = per_group.join(accepted, file, "left_semi").select(file, GROUP, "n", "mean", "stddev")
    return files, stats
