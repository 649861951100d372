"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are leaves of one hash tree per group (a language, say), and the groups'
tops are the leaves of the tree that ends in the root. Nodes pair up two by
two; one left over is hashed alone, so all leaves of a tree are equally deep.

The manifest is content-addressed: a record's key is the digest of a node, its
value the digests ten levels further down. A proof follows such records from
the root. The bits of a leaf's rank say which child to enter; the digest of
the other one is collected. Read backwards, these lead from the leaf up to the root.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.positions import with_position
from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.session import materialize

#: Levels of the tree in one record, which then lists up to 2 ** 10 digests.
RECORD_LEVELS = 10


class Manifest(NamedTuple):
    """Tables of a stored manifest.

    ``leaves``: ``tree, rank, size`` (leaves of the tree), ``digest`` and the row itself (``leaf``).
    ``records``: ``digest``, ``height`` (levels down to the children) and ``children``.
    ``trees``: ``tree, size, digest``. ``size`` is the number of trees and ``root`` their common
    digest, which is missing without any row.
    """

    leaves: DataFrame
    records: DataFrame
    trees: DataFrame
    size: int
    root: str | None


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value's length in bytes, a colon and the value; ``-`` for a missing one."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _levels(children: Column, height: Column) -> Column:
    """The digests of ``children`` and of the ``height`` levels above them, as an array of levels."""
    above = lambda level: F.transform(
        F.sequence(F.lit(0), F.shiftright(F.size(level) - 1, 1)),
        lambda i: F.sha2(F.concat(F.get(level, 2 * i), F.coalesce(F.get(level, 2 * i + 1), F.lit(""))), 256))
    return F.aggregate(F.sequence(F.lit(1), height), F.array(children), lambda levels, _: F.concat(levels, F.array(above(F.element_at(levels, -1)))))


def _grow(nodes: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Store the records above ``nodes`` (``tree, rank, size, digest``); return them and each tree's top."""
    spark = nodes.sparkSession
    largest = nodes.agg(F.max("size")).first()[0] or 0
    tops, step = nodes.filter("size = 1"), 0
    while largest > 1:
        # From how many nodes there are, it follows how many levels are left.
        height = sum((F.col("size") > (1 << level)).cast("int") for level in range(RECORD_LEVELS))
        records = (
            nodes.filter("size > 1").groupBy("tree", "size", F.shiftright("rank", RECORD_LEVELS).alias("rank"))
            .agg(F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children"))
            .withColumn("height", height)
            .withColumn("digest", F.element_at(F.element_at(_levels(F.col("children"), F.col("height")), -1), 1)))
        records.write.parquet(f"{folder}/step={step}")
        nodes = spark.read.parquet(f"{folder}/step={step}").select(
            "tree", "rank", F.shiftright(F.col("size") + (1 << RECORD_LEVELS) - 1, RECORD_LEVELS).alias("size"), "digest")
        tops = tops.unionByName(nodes.filter("size = 1"))
        largest, step = -(-largest >> RECORD_LEVELS), step + 1
    if not step:
        records = nodes.limit(0).select("digest", F.lit(0).alias("height"), F.array("digest").alias("children"))
        records.write.parquet(f"{folder}/step=0")
    return spark.read.parquet(folder).select("digest", "height", "children"), tops.select("tree", "digest")


def build_manifest(rows: DataFrame, folder: str, digest: str = "digest", group: str = "lang", order: str = "doc_id") -> Manifest:
    """Store the manifest of ``rows`` in the new ``folder``.

    Each row's leaf is its column ``digest``. A group's leaves stand in ascending
    ``order``; rows that tie there are ordered by their digest, and repeated
    rows are leaves of their own. A missing group or order value counts as the
    smallest. All columns of ``rows`` stay with the leaves, so it should hold
    keys, not texts. An empty table has no trees and no root.
    """
    spark = rows.sparkSession
    leaves = with_position(rows.select(
        F.col(group).alias("group"), F.col(order).alias("key"), F.col(digest).alias("digest"), F.struct("*").alias("leaf")), ["group", "key", "digest"])
    groups = leaves.groupBy("group").agg(F.min("position").alias("first"), F.count("digest").alias("size"))
    groups = with_position(groups, ["group"], "tree")
    lookup_join(leaves, groups, ["group"]).select("tree", (F.col("position") - F.col("first")).alias("rank"), "size", "digest", "leaf").write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")
    records, tops = _grow(leaves.drop("leaf"), f"{folder}/records")
    tops.join(groups.select("tree", "size"), "tree").write.parquet(f"{folder}/trees")
    trees = spark.read.parquet(f"{folder}/trees")
    size = trees.count()
    upper, root = _grow(trees.select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), F.lit(size).cast("long").alias("size"), "digest"), f"{folder}/upper_records")
    return Manifest(leaves, records.unionByName(upper), trees, size, next((r["digest"] for r in root.collect()), None))


def _descend(starts: DataFrame, wanted: DataFrame, records: DataFrame) -> DataFrame:
    """Follow the records from ``starts`` (``tree, size, digest, path``) to the ``wanted`` leaves (``tree, rank, leaf``).

    Leaves below the same node travel as one request until their ways part.
    Returns ``tree, leaf, digest, path``, with the collected digests from the top down.
    """
    records = records.dropDuplicates(["digest"]).withColumnRenamed("digest", "key")
    steps, largest = 1, starts.agg(F.max("size")).first()[0] or 0
    while largest > 1 << (RECORD_LEVELS * steps):
        steps += 1
    # A tree enters at the step from which its top record leads down to the leaves.
    enters = F.lit(1) + sum(((F.col("size") > (1 << (RECORD_LEVELS * k))).cast("int") for k in range(1, steps)), F.lit(0))
    starts = starts.select("tree", F.lit(0).cast("long").alias("node"), "digest", "path", (F.col("size") == 1).alias("alone"), enters.alias("enters"))
    reached = starts.drop("enters").limit(0)
    for step in range(steps, 0, -1):
        node, child = F.shiftright("rank", RECORD_LEVELS * step).alias("node"), F.shiftright("rank", RECORD_LEVELS * (step - 1)).alias("child")
        asked = wanted.select("tree", node, child, "leaf") if step == 1 else wanted.select("tree", node, child).distinct()
        carried = ["child", "leaf"] if step == 1 else ["child"]
        asked = asked.groupBy("tree", "node").agg(F.collect_list(F.struct(*carried)).alias("asked"))
        here = reached.unionByName(starts.filter(F.col("enters") == step).drop("enters")).join(asked, ["tree", "node"])
        # A lone leaf is the top of its tree and has no record.
        here = here.withColumn("key", F.when(~F.col("alone"), F.col("digest"))).join(records, "key", "left")
        here = here.withColumn("levels", F.when(F.col("alone"), F.array(F.array("digest"))).otherwise(_levels(F.col("children"), F.col("height"))))
        index = lambda request: request["child"].bitwiseAND((1 << RECORD_LEVELS) - 1).cast("int")
        falling = F.slice(F.array(*[F.lit(level) for level in reversed(range(RECORD_LEVELS))]), RECORD_LEVELS + 2 - F.size("levels"), F.size("levels") - 1)
        found = F.transform("asked", lambda request: F.struct(
            *[request[c].alias(c) for c in carried], F.get(F.get("levels", 0), index(request)).alias("digest"),
            F.transform(falling, lambda level: _beside(F.get("levels", level), F.call_function("shiftright", index(request), level))).alias("way")))
        reached = here.select("tree", "path", F.explode(found).alias("found")).select(
            "tree", F.col("found.child").alias("node"), "found.digest", F.concat("path", "found.way").alias("path"), F.lit(False).alias("alone"),
            *[F.col("found.leaf")] * (step == 1))
    return reached.select("tree", "leaf", "digest", "path")


def _beside(level: Column, place: Column) -> Column:
    """The digest that is hashed together with the one at ``place`` in ``level``: before it, after it, or none."""
    other = F.coalesce(F.get(level, place.bitwiseXOR(1)), F.lit(""))
    second = place.bitwiseAND(1) == 1
    return F.struct(F.when(second, other).otherwise("").alias("before"), F.when(second, "").otherwise(other).alias("after"))


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """The proofs of some of the manifest's ``leaves`` (by default all).

    One row per leaf: ``leaf`` (the row given to :func:`build_manifest`),
    ``digest``, ``subroot``, ``root`` and ``path``, an array from the leaf up to the
    root of what stands ``before`` and ``after`` the node on each level.
    """
    wanted = (manifest.leaves if leaves is None else leaves).select("tree", "rank", "leaf")
    tree = F.lit(0).cast("long").alias("tree")
    path = F.array().cast("array<struct<before:string,after:string>>").alias("path")
    start = manifest.trees.limit(1).select(tree, F.lit(manifest.size).cast("long").alias("size"), F.lit(manifest.root).alias("digest"), path)
    tops = _descend(start, manifest.trees.select(tree, F.col("tree").alias("rank"), F.struct("tree", "size").alias("leaf")), manifest.records)
    tops = materialize(tops.select("leaf.tree", "leaf.size", "digest", "path"))
    found = lookup_join(_descend(tops, wanted, manifest.records), tops.select("tree", F.col("digest").alias("subroot")), ["tree"])
    return found.select("leaf", "digest", "subroot", F.lit(manifest.root).alias("root"), F.reverse("path").alias("path"))


def folded_root(digest: str, path: str = "path") -> Column:
    """The root that follows from column ``digest`` as a leaf and the proof in ``path``."""
    return F.aggregate(path, F.col(digest), lambda below, side: F.sha2(F.concat(side["before"], below, side["after"]), 256))


def path_digest(path: str = "path") -> Column:
    """SHA-256 of the digests in ``path``, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda side: F.concat(side["before"], side["after"])), ""), 256)
