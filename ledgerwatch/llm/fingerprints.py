"""Document fingerprints by one-permutation MinHash, in Spark expressions only.

A text's 5-word shingles are hashed once. The top bits of a hash choose one of
the bins, which keeps its smallest hash. An empty bin borrows: it visits all
bins in a random order of its own and takes the value of the first that is not
empty (optimal densification). Of each bin the lowest
four bits are stored, as one hexadecimal digit. Two bins agree by chance in one
of sixteen cases, which the likeness of two fingerprints corrects for.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.positions import with_position
from ledgerwatch.sources.tables import read_table

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
STORED_BITS = 4
VALUE_BITS = 40
BUCKET_ROWS = 200

_WHITE = r"[ \t\n\x0B\f\r]+"

# Bin i visits the bins start + t * step (mod BINS) for t = 0, 1, ...; an odd step reaches all of them.
_RANDOM = random.Random(3)
STARTS = [_RANDOM.randrange(BINS) for _ in range(BINS)]
STEPS = [2 * _RANDOM.randrange(BINS // 2) + 1 for _ in range(BINS)]
#: So many visits are looked up one by one; a text that needs more has few full bins, whose turns are compared instead.
VISITS = 10


def add_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Append the fingerprint of column ``text`` as ``name``. A missing text counts as empty; a text of
    fewer than five words is one shingle."""
    words, least, full = (f"__{name}_{c}" for c in ("words", "least", "full"))
    at = lambda i: F.get(F.col(words), i)
    shingles = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))),
        lambda i: F.xxhash64(*[at(i + k) for k in range(SHINGLE_WORDS)]))
    # In a sorted array the hashes of one bin stand together, and the bins in their order.
    bin_of = lambda h: F.shiftright(h, 64 - BIN_BITS).cast("int") + BINS // 2
    marks = F.array(*[F.lit((i - BINS // 2) << (64 - BIN_BITS)) for i in range(BINS)])
    missing = F.array_except(F.sequence(F.lit(0), F.lit(BINS - 1)), F.transform(least, bin_of))
    rest = lambda h: h.bitwiseAND((1 << VALUE_BITS) - 1)
    numbers = lambda values: F.array(*[F.lit(v) for v in values])
    start, step, turns = numbers(STARTS), numbers(STEPS), numbers([pow(v, -1, BINS) for v in STEPS])
    turn = lambda i, h: ((bin_of(h) - F.get(start, i) + BINS) * F.get(turns, i)).bitwiseAND(BINS - 1)
    borrowed = lambda i: F.coalesce(
        *[F.get(F.col(full), (F.get(start, i) + t * F.get(step, i)).bitwiseAND(BINS - 1)) for t in range(VISITS)],
        rest(F.array_min(F.transform(least, lambda h: turn(i, h).cast("long") * (1 << VALUE_BITS) + rest(h)))))
    # Bins that borrow the same value store different bits of it.
    digit = lambda v: F.substring(F.lit("0123456789abcdef"), v.bitwiseAND((1 << STORED_BITS) - 1).cast("int") + 1, F.lit(1))
    return (
        rows.withColumn(words, F.transform(F.split(F.coalesce(F.col(text), F.lit("")), _WHITE), lambda w: F.xxhash64(w)))
        .withColumn(least, F.sort_array(shingles))
        .withColumn(least, F.filter(least, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(F.col(least), i - 1)))))
        .withColumn(full, F.transform(F.sort_array(F.concat(least, F.transform(missing, lambda i: F.get(marks, i)))), lambda h: F.nullif(rest(h), F.lit(0))))
        .withColumn(name, F.array_join(F.transform(full, lambda v, i: digit(F.coalesce(v, F.shiftright(borrowed(i) * (2 * i + 3), 20)))), ""))
        .drop(words, least, full))


def likeness(a: str, b: str) -> Column:
    """Estimated share of common shingles, 0 to 1, from two fingerprint columns."""
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(F.col(a), i, F.lit(1)) == F.substring(F.col(b), i, F.lit(1))))
    chance = 1 / (1 << STORED_BITS)
    return F.greatest((same / BINS - chance) / (1 - chance), F.lit(0.0))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Append ``next_<column>`` of the document with the next smaller ``doc_id``; the last one's next is the first.

    Documents are windowed in buckets of neighbouring ids. Each bucket also gets
    a copy of the row that follows its last one.
    """
    low, high, count = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("doc_id")).first()
    if not count:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    width = max(1, (high - low + 1) * BUCKET_ROWS // count)
    docs = docs.withColumn("__bucket", F.floor((F.col("doc_id") - low) / width))
    firsts = with_position(docs.groupBy("__bucket").agg(F.max("doc_id").alias("doc_id")), ["__bucket"])
    buckets = firsts.count()
    # The first row of each bucket, in falling order, follows the last row of the bucket above.
    guests = firsts.withColumn("position", (F.col("position") + 1) % buckets).select("doc_id", "position").join(
        firsts.select("position", F.col("__bucket").alias("__above")), "position").select("doc_id", "__above")
    guests = docs.join(guests, "doc_id").withColumn("__bucket", F.col("__above")).drop("__above")
    both = docs.withColumn("__guest", F.lit(False)).unionByName(guests.withColumn("__guest", F.lit(True)))
    falling = Window.partitionBy("__bucket").orderBy("__guest", F.desc("doc_id"))
    following = {f"next_{c}": F.lead(c).over(falling) for c in columns}
    return both.withColumns(following).filter(~F.col("__guest")).drop("__guest", "__bucket")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare both and the next document's.

    ``docs`` has a unique ``doc_id`` and ``text``; other columns are ignored. The
    edit replaces the last third of a text by the beginning of the next
    document's, in falling ``doc_id`` order. Missing texts count as empty; rows
    without a ``doc_id`` have no place in the order and are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).filter(F.col("doc_id").isNotNull())
    length = F.char_length("text")
    third = F.floor(length / 3).cast("int")
    edited = with_next(add_fingerprint(docs, "text", "fingerprint"), ["text", "fingerprint"]).select(
        "doc_id", length.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint",
        F.concat(F.substring("text", F.lit(1), length - third), F.substring("next_text", F.lit(1), third)).alias("edited"))
    return add_fingerprint(edited, "edited", "edited_fingerprint").select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "next_fingerprint").alias("near_next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint the ``documents`` table."""
    return compare_with_edits(read_table(spark, tables_dir, "documents"))
