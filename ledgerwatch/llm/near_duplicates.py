"""Near-duplicate documents by a MinHash LSH forest.

A document is the set of its 5-word shingles. Documents with equal sets are one
class, whose smallest id stands for all. Each class gets a MinHash signature,
and the forest is a number of sorted orders of the signatures, each starting at
another place of the signature. Similar documents share a long prefix in some
order and so lie close together there. A document's candidates are at first its
next neighbours with a common prefix of a least length, those with the longest
one where many signatures are alike.

Candidates whose signatures agree well enough are confirmed on the full sets,
in several passes, each only between documents that are not connected yet:

1. Direct neighbours in the first orders, which already link most copies.
2. All neighbours.
3. All documents that share one of their rarest shingles. Two sets above the
   threshold always do, if enough of the rarest are taken, so no link between two
   components is left out. Small groups give pairs; large ones are compared inside
   the tasks, which write only links that connect components.

Documents that share no region with another take part in the first reading of
the forest only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.components import connected_components
from ledgerwatch.llm.tokens import slices
from ledgerwatch.llm.workers import kept
from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.session import materialize
from ledgerwatch.sources.tables import read_table

SHINGLE_WORDS = 5
#: Documents are linked if 100 * shared >= PERCENT * all shingles of both.
PERCENT = 85
HASHES = 64
ORDERS = 16
KEY_HASHES = 8
LEAST_PREFIX = 3
NEIGHBOURS = 1
FIRST_ORDERS = 2
#: Signatures of linked documents agree in fewer places than expected by so many standard deviations once in a billion pairs.
DEVIATIONS = 6
MAX_CACHED_WORDS = 600_000
#: Shingles are counted in so many buckets. Any order of the shingles gives right results; rare ones first give few candidates.
COUNT_BITS = 20
#: Documents that share a rare shingle are listed as pairs in groups up to this size; larger groups are compared inside tasks.
SMALL_GROUP = 20
#: Bounds of a tile of such a group: documents, and shingles of all of them.
CROWD_ROWS, CROWD_SHINGLES = 500, 2_000_000
MATRIX_COLUMNS = 4096


class Shingler:
    """Sets of 64-bit shingle hashes and their signatures."""

    def __init__(self) -> None:
        self._words: dict[bytes, int] = {}
        random = np.random.default_rng(11)
        self._factors = random.integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
        self._offsets = random.integers(0, 1 << 63, HASHES, np.uint64)

    def shingles(self, text: str | None, words_each: int = SHINGLE_WORDS) -> np.ndarray:
        """Sorted hashes of the text's distinct shingles: ``words_each`` neighbouring words, A-Z in lower
        case, split at ASCII white space. A shorter text is one shingle; one without words has none."""
        words = (text or "").encode("utf-8", "replace").lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        known = self._words
        if len(known) > MAX_CACHED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        size = min(words_each, len(words))
        mixed = np.full(len(words) - size + 1, size, np.uint64)
        for k in range(size):
            mixed = (mixed ^ hashes[k:len(words) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The smallest 32 high bits of the shingles under each of ``HASHES`` hash functions."""
        least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
        for part in (shingles[i:i + 2048] for i in range(0, len(shingles), 2048)):
            values = ((part * self._factors[:, None] + self._offsets[:, None]) >> np.uint64(32)).astype(np.uint32)
            np.minimum(least, values.min(axis=1), out=least)
        return least


def shingler() -> Shingler:
    """The worker's shingler, kept from task to task."""
    return kept(Shingler)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_hash`` (of the whole set) and ``signature`` of each row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shingler()
        for batch in (part for whole in batches for part in slices(whole)):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = own.shingles(text)
                rows.append((doc_id, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None,
                             own.signature(found).astype(">u4").tobytes() if len(found) else None))
            types = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "n_shingles", "set_hash", "signature"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_hash binary, signature binary")


def _ordered(nodes: DataFrame) -> DataFrame:
    """Each row of ``nodes`` once per order, with its sort key there."""
    step = 4 * (HASHES // ORDERS)
    ring = F.concat("signature", "signature")
    orders = F.array(*[F.struct(F.lit(k).alias("order"), F.substring(ring, 1 + k * step, 4 * KEY_HASHES).alias("key")) for k in range(ORDERS)])
    return nodes.select("*", F.inline(orders)).drop("signature")


def _neighbours(nodes: DataFrame, percent: int) -> DataFrame:
    """Neighbours ``a`` > ``b`` in the forest over ``doc_id``, ``n_shingles``, ``signature`` and ``component``.

    ``close`` tells whether they stand side by side in one of the first orders,
    ``alike`` whether their sizes allow a link. Rows of one component make no
    pair, and only the first and last of a run of them count as neighbours.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: list[tuple] = []
        for batch in batches:
            found = []
            for row in zip(*[batch.column(c).to_pylist() for c in ("order", "key", "doc_id", "n_shingles", "component")]):
                order, key, doc, size, component = row
                before = [b for b in before if b[0] == order and b[1][:4 * LEAST_PREFIX] == key[:4 * LEAST_PREFIX]]
                for back, (_, _, other, other_size, other_component) in enumerate(reversed(before)):
                    if other_component != component:
                        alike = 100 * min(size, other_size) >= percent * max(size, other_size)
                        found.append((max(doc, other), min(doc, other), back == 0 and order < FIRST_ORDERS, alike))
                if len(before) > 1 and before[-1][4] == before[-2][4] == component:
                    before.pop()  # within a run of one component, its first and its last row stay
                before.append(row)
                before = before[-NEIGHBOURS:]
            columns = zip(*found) if found else ((),) * 4
            types = [pa.int64(), pa.int64(), pa.bool_(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["a", "b", "close", "alike"])

    return (
        _ordered(nodes).repartitionByRange("order", "key", "doc_id").sortWithinPartitions("order", "key", "doc_id")
        .mapInArrow(pairs, "a long, b long, close boolean, alike boolean")
        .groupBy("a", "b").agg(F.max("close").alias("close"), F.max("alike").alias("alike"))
    )


def _with_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``nodes`` with their ``shingles``, made anew from the texts."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found = [shingler().shingles(t).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(nodes.select("doc_id"), "doc_id", "left_semi")
    return nodes.join(texts.mapInArrow(sets, "doc_id long, shingles binary"), "doc_id")


def confirmed(nodes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of ``nodes`` whose full shingle sets are similar enough.

    Sets are only compared where the signatures agree in as many places as
    those of linked documents do.
    """
    share = percent / 100
    least = HASHES * share - DEVIATIONS * (HASHES * share * (1 - share)) ** 0.5

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, HASHES) for c in ("signature_a", "signature_b"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(axis=1) >= least))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            keep = []
            for a, b in zip(batch.column("shingles_a").to_pylist(), batch.column("shingles_b").to_pylist()):
                x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def with_both(pairs: DataFrame, column: str) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(nodes.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return pairs.select("a", "b", f"{column}_a", f"{column}_b")

    promising = with_both(pairs.select("a", "b"), "signature").mapInArrow(agree, "a long, b long")
    return with_both(promising, "shingles").mapInArrow(similar, "a long, b long")


def _bucket_counts(nodes: DataFrame) -> np.ndarray:
    """How many shingles of the ``nodes`` fall into each of the buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for shingles in batch.column(0).to_pylist():
                np.add.at(counts, np.frombuffer(shingles, np.uint64) >> np.uint64(64 - COUNT_BITS), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    found = nodes.select("shingles").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def _rarest_shingles(nodes: DataFrame, percent: int) -> DataFrame:
    """``shingle``, ``doc_id``, ``n_shingles``, ``component`` and ``few`` for the rarest shingles of each row.

    Of two sets above the threshold, the rarest shingles of the larger one hold
    one of the ``few`` rarest of the smaller one: else they would share too little.
    """
    counts = _bucket_counts(nodes)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            taken, lengths, few = [], [], []
            for shingles in batch.column(3).to_pylist():
                own = np.frombuffer(shingles, np.uint64)
                n = len(own)
                length = n + 1 + -percent * n // 100
                order = np.argsort(counts[own >> np.uint64(64 - COUNT_BITS)], kind="stable")  # equal counts stay in order of hash
                taken.append(own[order[:length]].view(np.int64))
                lengths.append(length)
                few.append(np.arange(length) < n + 1 + -2 * percent * n // (100 + percent))
            if taken:
                rows = [np.repeat(batch.column(c).to_numpy(), lengths) for c in range(3)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (np.concatenate(taken), *rows, np.concatenate(few))],
                                                 ["shingle", "doc_id", "n_shingles", "component", "few"])

    return nodes.select("doc_id", "n_shingles", "component", "shingles").mapInArrow(
        rarest, "shingle long, doc_id long, n_shingles long, component long, few boolean")


def _pairs_in_small_groups(rare: DataFrame, percent: int) -> DataFrame:
    """All pairs ``a`` > ``b`` in different components that share a shingle of ``rare`` and can be similar enough by their sizes."""
    larger = rare.select("shingle", F.col("doc_id").alias("other"), F.col("component").alias("other_component"), F.col("n_shingles").alias("other_size"))
    near = (F.col("n_shingles") <= F.col("other_size")) & (100 * F.col("n_shingles") >= percent * F.col("other_size"))
    return rare.filter("few").join(larger, "shingle").filter((F.col("component") != F.col("other_component")) & near).select(
        F.greatest("doc_id", "other").alias("a"), F.least("doc_id", "other").alias("b")).distinct()


def links_between(ids: np.ndarray, components: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all documents whose sets are similar enough; none between documents connected otherwise.

    The common shingles of all pairs at once are a product of the matrix of
    documents and shingles with itself, made from some columns at a time.
    """
    sizes = np.array([len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, column = np.repeat(np.arange(len(sets)), sizes)[counts[column] > 1], (np.cumsum(counts > 1) - 1)[column][counts[column] > 1]
    order = np.argsort(column, kind="stable")
    row, column, common = row[order], column[order], np.zeros((len(sets), len(sets)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
        part = slice(*np.searchsorted(column, (start, start + MATRIX_COLUMNS)))
        matrix = np.zeros((len(sets), MATRIX_COLUMNS), np.float32)
        matrix[row[part], column[part] - start] = 1
        common += matrix @ matrix.T
    linked, found, component = 100 * common >= percent * (sizes[:, None] + sizes - common), [], components.copy()
    for i in range(len(sets)):
        while (others := np.flatnonzero(linked[i] & (component != component[i]))).size:
            found.append((max(ids[i], ids[others[0]]), min(ids[i], ids[others[0]])))
            component[component == component[others[0]]] = component[i]
    return found


def _links_in_crowds(nodes: DataFrame, rare: DataFrame, percent: int) -> DataFrame:
    """Links ``a`` > ``b`` that connect the ``nodes`` in the large groups of ``rare``, confirmed on full sets inside the tasks.

    Groups are cut into tiles of bounded size, and each two tiles meet in one task. Only links
    that connect components leave it, so the result grows with the group, not with its pairs.
    """
    tiles = rare.groupBy("shingle").agg(F.ceil(F.greatest(F.count("doc_id") / CROWD_ROWS, F.sum("n_shingles") / CROWD_SHINGLES)).cast("int").alias("tiles"))
    members = rare.select("shingle", "doc_id", "component").join(tiles, "shingle").withColumn("tile", F.pmod(F.xxhash64("doc_id"), "tiles").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    members = members.withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))

    def connect(part: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in part["shingles"]]
        return pd.DataFrame(links_between(part["doc_id"].to_numpy(), part["component"].to_numpy(), sets, percent), columns=["a", "b"])

    return members.join(nodes.select("doc_id", "shingles"), "doc_id").groupBy("shingle", "low", "high").applyInPandas(connect, "a long, b long").distinct()


def _links_between_components(nodes: DataFrame, tried: DataFrame, percent: int) -> DataFrame:
    """Links that connect all components of ``nodes`` with similar documents, pairs already ``tried`` apart."""
    rare = materialize(_rarest_shingles(nodes, percent))
    groups = rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("doc_id").alias("members"))
    rare = materialize(rare.join(groups.filter("low < high").select("shingle", "members"), "shingle"))
    pairs = materialize(_pairs_in_small_groups(rare.filter(F.col("members") <= SMALL_GROUP), percent).join(tried, ["a", "b"], "left_anti"))
    return confirmed(nodes, pairs, percent).unionByName(_links_in_crowds(nodes, rare.filter(F.col("members") > SMALL_GROUP), percent))


def _linked_components(docs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of the ``nodes`` that are linked with another."""
    pairs = materialize(_neighbours(nodes.withColumn("component", F.col("doc_id")), percent))
    in_company = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    nodes = materialize(_with_sets(docs, nodes.join(in_company, "doc_id", "left_semi")))
    tried = pairs.filter("close and alike").select("a", "b")
    components = materialize(connected_components(confirmed(nodes, tried, percent)))
    for exhaustive in (False, True):
        named = components.withColumnRenamed("node", "doc_id")
        placed = nodes.join(named, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        if exhaustive:
            found = materialize(_links_between_components(placed, tried, percent))
        else:
            side = lambda name: placed.select(F.col("doc_id").alias(name), F.col("component").alias(f"in_{name}"))
            new = pairs.filter("alike").join(side("a"), "a").join(side("b"), "b").filter("in_a <> in_b").select("a", "b")
            new = materialize(new.join(tried, ["a", "b"], "left_anti"))
            found, tried = materialize(confirmed(nodes, new, percent)), tried.unionByName(new)
        if not found.isEmpty():
            stars = components.filter("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))
            components = materialize(connected_components(stars.unionByName(found)))
    return components


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents that are linked by near equality, directly or through others.

    ``docs`` has a unique ``doc_id`` and ``text``; other columns are ignored.
    Returns ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the
    smallest id of its group, its own if alone) and ``kept`` (whether it is
    that document). Missing texts and texts without words have an empty set and
    are linked with nothing. Rows without a ``doc_id`` are left out.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    signed = materialize(signatures(docs))
    classes = materialize(signed.filter("n_shingles > 0").groupBy("set_hash").agg(
        F.min("doc_id").alias("class_id"), F.count("doc_id").alias("copies"),
        F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")))
    nodes = classes.select(F.col("class_id").alias("doc_id"), "n_shingles", "signature")
    components = _linked_components(docs, nodes, percent).withColumnRenamed("node", "class_id")
    classes = classes.join(components, "class_id", "left").select("set_hash", "copies", F.coalesce("component", "class_id").alias("component_id"))
    grouped = lookup_join(signed.select("doc_id", "n_shingles", "set_hash"), classes, ["set_hash"], "left")
    component = F.coalesce("component_id", "doc_id")
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near-duplicates of the ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
