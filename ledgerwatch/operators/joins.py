"""Skew-safe lookup join and key filter.

Many jobs attach a per-group row (account statistics, series extents, a file's
header) to every row of a large fact table. A plain shuffle join sends all
rows of one key to one task, and one account or series may hold a third of
the data. ``lookup_join`` avoids that:

1. The lookup table is written to the checkpoint folder and counted, so its
   size is known, not guessed.
2. If its estimated size fits the broadcast bound, it is broadcast and the fact
   table is never shuffled.
3. Otherwise keys whose fact rows exceed a per-task bound are "hot". Their
   number is at most ``total / bound``, which the bound is chosen to keep
   small, so the hot-key list is broadcast safely. Fact rows of hot keys get a
   random salt in ``[0, salts)``; the lookup row of a hot key is repeated once
   per salt. The shuffle join on (keys, salt) then gives every task at most
   about ``rows_per_task`` fact rows of any key.

Keys match null-safely: a NULL key joins the lookup row whose key is NULL.

Often few joined rows are wanted, such as the outliers of their accounts. With
``keep``, a condition on the joined row, the shuffle join runs on the columns
that the condition needs. Whole rows are shuffled only where it may hold, as
``may_match`` tells from a small broadcast bitmap. With ``cells``, a rough form
of the condition, rows that cannot meet it are not shuffled at all.

``keep_keys`` is the matching filter: it keeps (or drops) the fact rows whose
keys appear in a key table, broadcasting the key table once its measured size
fits the bound.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.session import materialize

DEFAULT_ROWS_PER_TASK = 1_000_000
MAX_HOT_KEYS = 100_000

_SALTS = "__lookup_salts"
_SALT = "__lookup_salt"
_WEIGHT = "__lookup_weight"
_LIKELY = "__lookup_likely"
_CELL = "__lookup_cell"

#: The bitmap of ``may_match``: 65,536 blocks of 32 words with 64 bits, 17 MB at most.
BLOCKS, WORDS, WORD_BITS = 1 << 16, 32, 64


def table_bytes(table: DataFrame) -> int:
    """Size of ``table`` in Spark's binary row format: its rows' fixed parts and the measured length of texts.

    A nested column is measured by its length as JSON.
    """
    fixed = 8 + 16 * len(table.columns)
    lengths = [F.octet_length(f.name) if isinstance(f.dataType, (T.StringType, T.BinaryType)) else F.octet_length(F.to_json(F.struct(f.name)))
               for f in table.schema.fields if not isinstance(f.dataType, (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType))]
    size = F.lit(fixed)
    for length in lengths:
        size = size + F.coalesce(length, F.lit(0))
    return table.agg(F.sum(size)).first()[0] or 0


def broadcast_bound(spark) -> int:
    """The session's broadcast threshold in bytes; negative means never broadcast."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    text = str(raw).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix):
            return int(float(text[: -len(suffix)]) * units[suffix])
    return int(text)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                   extra: Sequence[str] = ()) -> DataFrame:
    """Join on ``keys`` (NULL equals NULL) plus ``extra`` plain-equality columns.

    The result keeps the left side's key columns and the right side's other
    columns.
    """
    renamed = right
    for k in [*keys, *extra]:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond: list[Column] = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    cond += [F.col(k) == F.col(f"__r_{k}") for k in extra]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in [*keys, *extra]])


def may_match(facts: DataFrame, keys_table: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """Append ``out``: true for every fact row whose ``keys`` appear in ``keys_table``, and by chance for a few others.

    Each key sets one of 134 million bits, so with 4 million keys about 3 percent
    of the other rows are true as well. The facts are not shuffled, and the bitmap
    has the same size for any number of keys.
    """
    def place(columns: Sequence[str]) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(BLOCKS * WORDS * WORD_BITS))

    def word(bit: Column) -> Column:
        return F.floor(bit / WORD_BITS) % WORDS

    bit = F.col("_bit")
    words = keys_table.select(place(keys).alias("_bit")).groupBy(
        F.floor(bit / (WORDS * WORD_BITS)).alias("_block"), word(bit).alias("_word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(_bit % {WORD_BITS} AS int))")).alias("_bits"))
    by_word = F.map_from_entries(F.collect_list(F.struct("_word", "_bits")))
    blocks = words.groupBy("_block").agg(by_word.alias("_set")).select(
        "_block", F.transform(F.sequence(F.lit(0), F.lit(WORDS - 1)), lambda w: F.coalesce(F.col("_set")[w.cast("long")], F.lit(0))).alias("_words"))
    placed = facts.withColumn("_bit", place(keys)).withColumn("_block", F.floor(bit / (WORDS * WORD_BITS)))
    joined = placed.join(F.broadcast(materialize(blocks)), "_block", "left")
    is_set = F.getbit(F.get("_words", word(bit).cast("int")), (bit % WORD_BITS).cast("int")) == 1
    return joined.withColumn(out, F.coalesce(is_set, F.lit(False))).drop("_bit", "_block", "_words")


def with_company(rows: DataFrame, keys: Sequence[str], slot: Column) -> DataFrame:
    """Drop rows that are alone: no other row with their ``keys`` has the same ``slot`` (a whole number) or one next to it.

    A few rows that are alone stay by chance (see :func:`may_match`). Only hashes are shuffled.
    """
    placed = rows.withColumn("_keys", F.xxhash64(*keys)).withColumn("_slot", slot.cast("long"))
    pairs = placed.select("_keys", F.explode(F.array(F.col("_slot"), F.col("_slot") + 1)).alias("_slot"))
    shared = pairs.groupBy("_keys", "_slot").agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
    slots = shared.select("_keys", F.explode(F.array(F.col("_slot") - 1, F.col("_slot"))).alias("_slot"))
    return may_match(placed, slots, ["_keys", "_slot"], "_company").filter("_company").drop("_keys", "_slot", "_company")


def lookup_join(facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner",
                broadcast_bytes: int | None = None,
                rows_per_task: int = DEFAULT_ROWS_PER_TASK, seed: int = 7,
                keep: Column | None = None, tested: Sequence[str] = (),
                cells: tuple[Column, str] | None = None) -> DataFrame:
    """Attach to each fact row the ``table`` row with the same ``keys``.

    ``table`` must hold at most one row per key. Hot keys are counted in
    ``facts``, so keys that match nothing are spread as well.
    ``broadcast_bytes`` defaults to the session's broadcast threshold.

    ``keep`` leaves only the joined rows that meet it. It may use the columns
    of ``table`` and, of ``facts``, the keys and the ``tested`` columns.
    ``cells`` holds a value of the fact row and the name of an array column of
    ``table``, which is not joined: ``keep`` holds only where the array has the value.
    """
    if keep is not None and how != "inner":
        raise ValueError("keep needs an inner join")
    if cells is not None and keep is None:
        raise ValueError("cells needs keep")
    keys = list(keys)
    spark = facts.sparkSession
    table = materialize(table)
    if cells is not None:
        cell, listed = cells
        possible = table.select(*keys, F.explode(listed).alias(_CELL))
        table = table.drop(listed)
    bound = broadcast_bound(spark) if broadcast_bytes is None else broadcast_bytes
    if bound >= 0 and table_bytes(table) <= bound:
        joined = null_safe_join(facts, F.broadcast(table), keys, how)
        return joined if keep is None else joined.filter(keep)

    if cells is not None:
        facts = may_match(facts.withColumn(_CELL, cell), possible, [*keys, _CELL], _LIKELY).filter(_LIKELY).drop(_LIKELY, _CELL)
    weights = materialize(facts.groupBy(*keys).agg(F.count(F.lit(1)).alias(_WEIGHT)))
    total = weights.agg(F.sum(_WEIGHT)).first()[0] or 0
    per_task = max(rows_per_task, math.ceil(total / MAX_HOT_KEYS), 1)
    hot = weights.filter(F.col(_WEIGHT) > per_task).select(
        *keys, F.ceil(F.col(_WEIGHT) / F.lit(per_task)).cast("int").alias(_SALTS)
    )
    # At most total / per_task <= MAX_HOT_KEYS rows, so broadcasting is safe.
    hot = F.broadcast(hot)
    if keep is None:
        return _salted_join(facts, table, hot, keys, how, seed)
    wanted = _salted_join(facts.select(*keys, *tested), table, hot, keys, how, seed).filter(keep)
    likely = may_match(facts, wanted, [*keys, *tested], _LIKELY).filter(_LIKELY).drop(_LIKELY)
    return _salted_join(likely, table, hot, keys, how, seed).filter(keep)


def _salted_join(facts: DataFrame, table: DataFrame, hot: DataFrame, keys: list[str], how: str, seed: int) -> DataFrame:
    """Shuffle join that deals the fact rows of each ``hot`` key to several tasks."""
    tagged = null_safe_join(facts, hot, keys, "left").withColumn(
        _SALT,
        F.when(F.col(_SALTS).isNull(), F.lit(0)).otherwise(
            F.floor(F.rand(seed) * F.col(_SALTS)).cast("int")
        ),
    ).drop(_SALTS)
    repeated = null_safe_join(table, hot, keys, "left").withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_SALTS), F.lit(1)) - 1))
    ).drop(_SALTS)
    return null_safe_join(tagged, repeated, keys, how, extra=[_SALT]).drop(_SALT)


def keep_keys(facts: DataFrame, keys_table: DataFrame, keys: Sequence[str], how: str = "left_semi",
              broadcast_bytes: int | None = None) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the fact rows whose keys
    appear in ``keys_table`` (NULL matching NULL).

    The key table is written to the checkpoint folder and measured; it is
    broadcast when it fits the broadcast bound, so the facts are not shuffled.
    Otherwise a shuffle join runs, where adaptive execution splits skewed keys
    of the fact side.
    """
    keys = list(keys)
    table = materialize(keys_table.select(*keys).distinct())
    bound = broadcast_bound(facts.sparkSession) if broadcast_bytes is None else broadcast_bytes
    if bound >= 0 and table_bytes(table) <= bound:
        table = F.broadcast(table)
    return null_safe_join(facts, table, keys, how)
