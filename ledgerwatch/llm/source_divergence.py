"""How the word use of a language's sources differs, with exact whole numbers.

Each group (a source's documents in one language) gives every term of the
language a share of a thousand million, from the term's count there. The
divergence of two groups sums a function of both shares over all terms. As a
share depends on the count alone, it is enough to know how many terms have
count i in one group and count j in the other: for each group and count the
ids of its terms are kept as bitmaps, and the bits that two bitmaps have in
common are counted. Terms missing in one or both groups follow from the totals.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.positions import with_position
from ledgerwatch.llm.tokens import slices
from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.session import materialize
from ledgerwatch.sources.tables import read_table

WHOLE = 1_000_000_000
MIN_DOCUMENTS = 3
TOP_TERMS = 200

#: Distinct terms that a task counts before it passes them on.
COUNTED_TERMS = 500_000
#: Bytes of a text that are cut into words at once.
PIECE_BYTES = 1 << 20
#: Two tiles of groups, and a block of 64-term bitmaps, are compared at once.
TILE_GROUPS = 64
BLOCK_WORDS = 32
PAIRS_AT_ONCE = 1 << 20

# Letters are A-Z, in lower case from here on, and every byte of a character beyond ASCII.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _pieces(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded size."""
    data, start = text.encode().translate(_LETTERS), 0
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n`` (occurrences) and ``documents`` of each group's terms in ``docs`` (``lang, source, text``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences, documents = defaultdict(Counter), defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in occurrences.items():
                names, n = pa.array(terms.keys(), pa.binary()).cast(pa.string()), pa.array(terms.values(), pa.int64())
                found = pa.array(map(documents[lang, source].__getitem__, terms), pa.int64())
                group = [pa.array([value] * len(terms), pa.string()) for value in (lang, source)]
                yield from slices(pa.RecordBatch.from_arrays([*group, names, n, found], ["lang", "source", "term", "n", "documents"]), 10_000)
            occurrences.clear()
            documents.clear()

        for batch in batches:
            for part in slices(batch):
                for lang, source, text in zip(*(c.to_pylist() for c in part.columns)):
                    seen = set()
                    for terms in _pieces(text):
                        occurrences[lang, source].update(terms)
                        seen.update(terms)
                    documents[lang, source].update(seen)
                if sum(map(len, occurrences.values())) > COUNTED_TERMS:
                    yield from counted()
        yield from counted()

    partial = docs.mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A term's share of ``WHOLE`` from its count, with 1 added to every count and to the result."""
    grown = F.lit(WHOLE).cast("decimal(10,0)") * (n + 1).cast("decimal(19,0)")
    return 1 + F.call_function("div", grown, F.greatest(total + terms, F.lit(1)).cast("decimal(19,0)"))


def _divergence(p, q):
    """The part of one term, from its share in a group and in another; for columns and arrays."""
    return F.call_function("div", (p - q) * (p - q), q) if isinstance(p, Column) else (p - q) ** 2 // q


def _groups_of(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sources in a part and each one's share for a count of 0; each row's source, as a number, and share."""
    sources, first, group = np.unique(part["source"].to_numpy(str), return_index=True, return_inverse=True)
    return sources, part["absent"].to_numpy()[first], group, part["share"].to_numpy()


def _sums(part: pd.DataFrame, sources: np.ndarray, sums: np.ndarray) -> pd.DataFrame:
    """One row per ordered pair of sources that these tiles are compared for."""
    tiles = dict(zip(part["source"], part["tile"]))
    tile = np.array([tiles[s] for s in sources])
    wanted = (tile[:, None] != tile[None, :]) | (part["low"].iloc[0] == part["high"].iloc[0])
    a, b = np.nonzero(wanted & ~np.eye(len(sources), dtype=bool))
    return pd.DataFrame({"lang": part["lang"].iloc[0], "source": sources[a], "item": sources[b], "value": sums[a, b]})


def _as_if_disjoint(part: pd.DataFrame) -> pd.DataFrame:
    """Sums over all terms as if no term occurred in both groups, from the number of ``terms`` with each count."""
    sources, absent, group, share = _groups_of(part)
    terms, sums = part["terms"].to_numpy(), np.zeros((len(sources), len(sources)), np.int64)
    for other, q in enumerate(absent):
        # The other group lacks all terms of this one, and this one lacks all terms of the other.
        np.add.at(sums[:, other], group, terms * _divergence(share, q))
        np.add.at(sums[other], group, np.where(part["n"] > 0, terms * (_divergence(q, share) - _divergence(q, absent[group])), 0))
    return _sums(part, sources, sums)


def _in_common(part: pd.DataFrame) -> pd.DataFrame:
    """What changes in these sums by terms that occur in both groups, from the bitmaps of a block."""
    part = part.sort_values("word")
    sources, absent, group, share = _groups_of(part)
    word, bits, absent = part["word"].to_numpy(), part["bits"].to_numpy().view(np.uint64), absent[group]
    sums = np.zeros(len(sources) ** 2, np.int64)
    first, size = np.searchsorted(word, word), np.searchsorted(word, word, "right") - np.searchsorted(word, word)
    for rows in np.split(np.arange(len(word)), np.flatnonzero(np.diff(size.cumsum() // PAIRS_AT_ONCE)) + 1):
        # Each row meets all rows with bitmaps of the same 64 terms.
        a = np.repeat(rows, size[rows])
        b = np.arange(len(a)) - np.repeat(size[rows].cumsum() - size[rows], size[rows]) + first[a]
        both = np.bitwise_count(bits[a] & bits[b]).astype(np.int64)
        met = (both > 0) & (group[a] != group[b])
        a, b, both = a[met], b[met], both[met]
        change = _divergence(share[a], share[b]) - _divergence(share[a], absent[b]) - _divergence(absent[a], share[b]) + _divergence(absent[a], absent[b])
        np.add.at(sums, group[a] * len(sources) + group[b], both * change)
    return _sums(part, sources, sums.reshape(len(sources), -1))


def _between_groups(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item`` (another source) and ``value``, the divergence of each ordered pair."""
    shares = ["lang", "source", "n", _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"), "absent", "tile",
              F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")]
    paired = lambda rows: rows.withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
    bitmaps = materialize(terms.groupBy("lang", "source", "n", F.shiftright("id", 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("id").bitwiseAND(63).cast("int"))).alias("bits")))
    sizes = bitmaps.groupBy("lang", "source", "n").agg(F.sum(F.bit_count("bits")).alias("size"))
    sizes = sizes.unionByName(groups.select("lang", "source", F.lit(0).cast("long").alias("n"), (F.col("terms") - F.col("own")).alias("size")))
    sizes = lookup_join(sizes, groups, ["lang", "source"]).select(*shares, "size")
    blocks = lookup_join(bitmaps, groups, ["lang", "source"]).select(*shares, "word", "bits")
    schema = "lang string, source string, item string, value long"
    apart = paired(sizes).withColumnRenamed("size", "terms").groupBy("lang", "low", "high").applyInPandas(_as_if_disjoint, schema)
    common = paired(blocks).groupBy("lang", "low", "high", F.floor(F.col("word") / BLOCK_WORDS)).applyInPandas(_in_common, schema)
    return apart.unionByName(common).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the groups (``lang``, ``source``) of ``docs`` with each other and with their language.

    Terms are runs of letters and characters beyond ASCII, with A-Z in lower
    case; those in fewer than ``min_documents`` of a language's documents are
    left out. Missing texts, languages and sources count as empty, repeated rows
    as further documents; other columns are ignored. Returns ``lang, source, part, item, value, rank``:

    * part ``pair``: the divergence from each other source of the language, also for groups without terms;
    * part ``term``: the ``top_terms`` terms that the group uses more than its language does.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = materialize(count_terms(docs))
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents")).filter(F.col("documents") >= min_documents)
    # Terms with similar counts get neighbouring ids, which leaves few different counts in a bitmap's range.
    kept = with_position(kept.withColumn("rarity", -F.col("lang_n")), ["lang", "rarity", "term"], "id").select("lang", "term", "lang_n", "id")
    terms = materialize(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n", "id"))

    langs = kept.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("id").alias("terms"))
    own = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("id").alias("own"))
    groups = docs.select("lang", "source").distinct().join(own, ["lang", "source"], "left").join(langs, ["lang"], "left").fillna(0)
    in_lang = Window.partitionBy("lang").orderBy("source")
    groups = materialize(groups.withColumn("tile", F.floor((F.row_number().over(in_lang) - 1) / TILE_GROUPS).cast("int"))
                         .withColumn("tiles", F.max("tile").over(Window.partitionBy("lang")) + 1)
                         .withColumn("absent", _share(F.lit(0), F.col("total"), F.col("terms"))))

    shares = lookup_join(terms, groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"))
    most = shares.filter("p > q").withColumn("value", _divergence(F.col("p"), F.col("q")))
    return _ranked(_between_groups(terms, groups), "pair").unionByName(_ranked(most, "term").filter(F.col("rank") <= top_terms))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of the ``documents`` table."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
