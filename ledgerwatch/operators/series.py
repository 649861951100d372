"""Ordered-series windows that stay distributed when one series is huge.

A trailing moving average or a row position is a window over a whole series.
Partitioning that window by the series key alone puts a long series (or a
table with no key at all) into a single task. With a ``bucket`` - any column
that never decreases along the series order, such as the bar's day - the work
splits into (series, bucket) partitions:

* Exact copies of a row are first collapsed into one row and a count (partial
  aggregation, so even a group of copies holding a third of the data costs one
  row per task). Copies are interchangeable, so only their number matters.
* Each distinct row gets its rank inside its (series, bucket), in one shuffle
  and sort, and looks back at the distinct rows just before it there.
* A small per-bucket summary (its last ``n - 1`` values, or its row count) is
  carried forward across buckets with a window over that summary, which has
  one row per bucket, not per data row, and is joined back on (series,
  bucket); the big side is already partitioned that way.
* Finally every distinct row is expanded back into its copies, in chunks of
  bounded size.

Without a bucket the plain window is used. Results are identical as long as
rows that tie on every ordering column are equal in every column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions._util import ColumnOrName, as_col

_B = "_bucket"
_RN = "_rn"
_CNT = "_cnt"
_M = "_copies"
_J = "_copy"
EXPAND_CHUNK = 100_000


def _series_cols(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Null-free stand-ins for the series keys, so partitioning and the
    summary join use the same plain expressions (a NULL key is its own series)."""
    cols: list[str] = []
    for i, k in enumerate(keys):
        df = df.withColumn(f"_sk{i}", F.coalesce(F.col(k).cast("string"), F.lit(""))).withColumn(
            f"_sn{i}", F.col(k).isNull()
        )
        cols += [f"_sk{i}", f"_sn{i}"]
    return df, cols


def _ordered(order: Sequence[ColumnOrName]) -> list[Column]:
    return [as_col(c) for c in order]


def collapse_copies(df: DataFrame, count: str = _M) -> DataFrame:
    """One row per distinct row, with the number of its copies in ``count``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count))


def expand_copies(df: DataFrame, count: str = _M, index: str = _J, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Each row repeated ``count`` times, with ``index`` from 0; no array longer
    than ``chunk`` is ever built, however many copies a row has."""
    chunks = F.sequence(F.lit(0).cast("long"), F.ceil(F.col(count) / F.lit(chunk)).cast("long") - 1)
    df = df.withColumn("_chunk", F.explode(chunks))
    first = F.col("_chunk") * F.lit(chunk)
    last = F.least(F.col(count).cast("long"), first + F.lit(chunk)) - 1
    return df.withColumn(index, F.explode(F.sequence(first, last))).drop("_chunk")


def _bucketed(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], bucket: Column):
    collapsed = collapse_copies(df.withColumn(_B, bucket))
    x, skeys = _series_cols(collapsed, keys)
    part = [*skeys, _B]
    w = Window.partitionBy(*part).orderBy(*_ordered(order))
    x = x.withColumn(_RN, F.row_number().over(w)).withColumn(_CNT, F.count(F.lit(1)).over(Window.partitionBy(*part)))
    return x, skeys, w


def _values(entries: Column) -> Column:
    """Expand (rank, value, copies) entries, sorted by rank, into their values."""
    return F.flatten(F.transform(F.sort_array(entries), lambda e: F.array_repeat(e["v"], e["k"].cast("int"))))


def _last(arr: Column, k: Column | int) -> Column:
    k = F.lit(k) if isinstance(k, int) else k
    return F.slice(arr, F.greatest(F.size(arr) - k + 1, F.lit(1)), k)


def _mean(frame: Column) -> Column:
    """Mean of the non-NULL elements, summed in order; NULL when there are none."""
    acc = F.aggregate(
        frame,
        F.struct(F.lit(0.0).alias("s"), F.lit(0).cast("long").alias("c")),
        lambda a, e: F.when(e.isNull(), a).otherwise(F.struct((a["s"] + e).alias("s"), (a["c"] + 1).alias("c"))),
    )
    return F.when(acc["c"] > 0, acc["s"] / acc["c"])


def moving_average(df: DataFrame, value: str, keys: Sequence[str], order: Sequence[ColumnOrName],
                   n: int = 3, bucket: Column | None = None, out: str = "moving_avg") -> DataFrame:
    """Add ``out``: the mean of the non-NULL ``value`` over each row and the
    ``n - 1`` rows before it in its series (``keys``) ordered by ``order``.

    The first rows of a series use shorter frames; a NULL value takes a slot
    but is not averaged; the result is NULL when the frame has no value.
    """
    if n < 1:
        raise ValueError("window length must be at least 1")
    if n == 1:
        return df.withColumn(out, F.col(value).cast("double"))
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*_ordered(order)).rowsBetween(1 - n, 0)
        return df.withColumn(out, F.avg(value).over(w))

    columns = df.columns
    x, skeys, w = _bucketed(df, keys, order, bucket)
    v = F.col(value).cast("double")
    # (rank, value, copies that can matter): at most n - 1 copies of a row reach a later frame.
    entry = F.struct(F.col(_RN).alias("r"), v.alias("v"), F.least(F.col(_M), F.lit(n - 1)).alias("k"))
    lags = [f"_lag{i}" for i in range(1, n)]
    for i, name in enumerate(lags, start=1):
        x = x.withColumn(name, F.lag(entry, i).over(w))
    frame = w.rowsBetween(1 - n, 0)
    x = x.withColumn("_local", F.avg(v).over(frame)).withColumn("_most", F.max(_M).over(frame))
    # Most rows are deep inside their bucket with no copies in their frame:
    # the plain window average is their answer and the array work is skipped.
    simple = (F.col(_RN) >= n) & (F.col("_most") == 1)

    # Each array below gets its own column, so later expressions refer to it
    # instead of repeating it (keeps plans and generated code small).
    tails = (
        x.filter(F.col(_RN) > F.col(_CNT) - (n - 1))
        .groupBy(*skeys, _B)
        .agg(F.collect_list(entry).alias("t"))
        .select(*skeys, _B, _values(F.col("t")).alias("t"))
        .select(*skeys, _B, _last(F.col("t"), n - 1).alias("tail"))
    )
    before_bucket = Window.partitionBy(*skeys).orderBy(_B).rowsBetween(1 - n, -1)
    carried = F.flatten(F.transform(
        F.sort_array(F.collect_list(F.struct(F.col(_B).alias("b"), F.col("tail").alias("tail"))).over(before_bucket)),
        lambda e: e["tail"],
    ))
    prefix = tails.select(*skeys, _B, carried.alias("_carried")).select(
        *skeys, _B, _last(F.col("_carried"), n - 1).alias("_prefix")
    )

    joined = x.join(prefix, [*skeys, _B], "left")
    in_bucket = _values(F.filter(F.array(*[F.col(name) for name in lags]), lambda e: e.isNotNull()))
    pre = F.coalesce(F.col("_prefix"), F.array().cast("array<double>"))
    joined = joined.withColumn("_seen", F.when(~simple, F.concat(pre, in_bucket)))
    joined = joined.withColumn("_before", F.when(~simple, _last(F.col("_seen"), n - 1)))
    # Copy j of this row sees the last n-1-j values before it and j+1 of its own copies.
    own = F.least(F.col(_M), F.lit(n)).cast("int")
    per_copy = F.transform(
        F.sequence(F.lit(0), own - 1),
        lambda j: _mean(F.concat(_last(F.col("_before"), F.lit(n - 1) - j), F.array_repeat(v, j + 1))),
    )
    result = joined.withColumn("_per_copy", F.when(simple, F.array(F.col("_local"))).otherwise(per_copy))
    result = expand_copies(result).withColumn(
        out, F.element_at(F.col("_per_copy"), F.least(F.col(_J), F.lit(n - 1)).cast("int") + 1)
    )
    return result.select(*columns, out)


def series_positions(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName],
                     bucket: Column | None = None, out: str = "position") -> DataFrame:
    """Add ``out``: each row's 0-based position in its series order."""
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*_ordered(order))
        return df.withColumn(out, (F.row_number().over(w) - 1).cast("long"))
    columns = df.columns
    x, skeys, w = _bucketed(df, keys, order, bucket)
    x = x.withColumn("_start", F.coalesce(F.sum(_M).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    sizes = x.groupBy(*skeys, _B).agg(F.sum(_M).alias("_size"))
    earlier = Window.partitionBy(*skeys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*skeys, _B, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    joined = x.join(offsets, [*skeys, _B], "left")
    result = expand_copies(joined).withColumn(out, (F.col("_offset") + F.col("_start") + F.col(_J)).cast("long"))
    return result.select(*columns, out)


def preview(df: DataFrame, order: Sequence[ColumnOrName], rows: int = 20) -> DataFrame:
    """The first ``rows`` rows in ``order`` (a distributed top-k, not a sort of everything)."""
    return df.orderBy(*_ordered(order)).limit(rows)


def with_previous(df: DataFrame, values: Sequence[str], keys: Sequence[str], order: Sequence[str],
                  bucket: Column, out: str = "previous") -> DataFrame:
    """Append ``out``, the ``values`` of the row before in its series as a struct; NULL on the first row.

    ``keys`` must not be NULL, and ``bucket`` must rise with ``order``. Each bucket
    is sorted on its own; its first row takes the last row of the bucket
    before from a summary with one row per bucket.
    """
    value = F.struct(*values)
    df = df.withColumn(_B, bucket)
    last = df.groupBy(*keys, _B).agg(F.max_by(value, F.struct(*order)).alias("_last"))
    before = last.withColumn("_before", F.lag("_last").over(Window.partitionBy(*keys).orderBy(_B))).drop("_last")
    inside = F.lag(value).over(Window.partitionBy(*keys, _B).orderBy(*_ordered(order)))
    joined = df.withColumn("_inside", inside).join(before, [*keys, _B])
    return joined.withColumn(out, F.coalesce("_inside", "_before")).drop(_B, "_inside", "_before")


def last_known(df: DataFrame, value: str, keys: Sequence[str], order: str, bucket: Column, out: str, following: bool = False) -> DataFrame:
    """Append ``out``: the last non-NULL ``value`` of the series up to each row's ``order``, ties included.

    With ``following`` it is the first one from the row's ``order`` on. ``keys``
    must not be NULL, and ``bucket`` must rise with ``order``. Each bucket is sorted on
    its own; what it takes over comes from a summary with one row per bucket.
    """
    place = F.when(F.col(value).isNotNull(), F.col(order))
    direction, nearest = (F.desc, F.min_by) if following else (F.asc, F.max_by)
    df = df.withColumn(_B, bucket)
    summary = df.groupBy(*keys, _B).agg(nearest(value, place).alias("_known"))
    earlier = Window.partitionBy(*keys).orderBy(direction(_B)).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, _B, F.last("_known", True).over(earlier).alias("_carried"))
    inside = F.last(value, True).over(Window.partitionBy(*keys, _B).orderBy(direction(order)))
    joined = df.withColumn("_inside", inside).join(summary, [*keys, _B])
    return joined.withColumn(out, F.coalesce("_inside", "_carried")).drop(_B, "_inside", "_carried")
