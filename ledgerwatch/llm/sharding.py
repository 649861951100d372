"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked. All documents start in shards of equal
row counts. In each round every linked document asks to move to the shard that
holds most of its neighbours. A shard admits what its quota allows: as many as
it has documents without links, which can make room at no cost, and as many more
as leave it in the same round. So linked documents also trade places, and
rounds go on as long as each halves the number of documents apart from their group.

Groups that are still split then are placed whole, the largest first, and the
documents without links fill the places left. Row counts stay at most one apart.

All of it is grouped counts, equi-joins and distributed sorts on a few small
columns; texts are read once and never shuffled.
"""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.positions import with_position
from ledgerwatch.operators.joins import lookup_join
from ledgerwatch.session import materialize
from ledgerwatch.sources.tables import read_table

SHARDS = 40
ROW_OVERHEAD = 16
#: Linked documents that one task handles.
LINKED_PER_TASK = 200_000


def _by_shard(values: dict[int, int], shards: int) -> F.Column:
    """An array column with a number for each shard."""
    return F.array(*[F.lit(int(values.get(s, 0))).cast("long") for s in range(shards)])


def _counts(rows: DataFrame, shard: str) -> dict[int, int]:
    return {r[0]: r[1] for r in rows.groupBy(shard).agg(F.count(F.lit(1))).collect()}


def _place_in(rows: DataFrame, shard: str, order: list[str], shards: int, name: str) -> DataFrame:
    """Append each row's place, from 0, among the rows of its ``shard``."""
    rows = with_position(rows, [shard, *order], name)
    counts, before, total = _counts(rows, shard), {}, 0
    for s in range(shards):
        before[s], total = total, total + counts.get(s, 0)
    return rows.withColumn(name, F.col(name) - F.get(_by_shard(before, shards), F.col(shard)))


def within_quotas(asked: dict[tuple[int, int], int], room: dict[int, int]) -> dict[tuple[int, int], int]:
    """How many of the moves ``asked`` for, from shard to shard, can be made at once without any shard exceeding its ``room``."""
    moves = Counter(asked)
    while True:
        gain = Counter()
        for (source, target), n in moves.items():
            gain[target] += n
            gain[source] -= n
        if all(n <= room[s] for s, n in gain.items()):
            return {way: n for way, n in moves.items() if n}
        for s, n in gain.items():
            for way in [w for w in moves if w[1] == s]:
                refused = min(moves[way], max(n - room[s], 0))
                moves[way] -= refused
                n -= refused


def whole_places(groups: dict[int, int], room: dict[int, int]) -> dict[int, list[dict[str, int]]]:
    """Shards for whole groups, from the number of ``groups`` of each size; ``room`` shrinks by them.

    For each size it lists shards, each with the number of groups up to it. Groups that fit nowhere are left out.
    """
    places = {}
    for size in sorted(groups, reverse=True):
        placed, ends = 0, []
        for s in sorted(room, key=room.get, reverse=True):
            taken = min(groups[size] - placed, room[s] // size)
            if taken > 0:
                placed, room[s] = placed + taken, room[s] - taken * size
                ends.append({"until": placed, "shard": s})
        places[size] = ends
    return places


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every row of ``docs`` (``doc_id``, ``text``) into one of ``shards`` shards.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus a fixed overhead),
    ``text_crc32``, ``shard`` and ``slot``, the row's place in its shard. Missing
    texts count as empty and, like all equal texts, are linked. Equal texts are split only if no
    shard has room for all of them. Repeated rows and rows without a ``doc_id`` are placed like others, an empty table
    gives an empty one, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long"), (F.length(text) + ROW_OVERHEAD).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    key = ["text_hash", "text_crc32", "size"]
    rows = with_position(rows, ["doc_id", *key])
    groups = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    linked = materialize(lookup_join(rows, groups, key).select(*key, "copies", "position", (F.col("position") % shards).cast("int").alias("shard")))

    total, held = rows.count(), _counts(linked, "shard")
    tasks = max(8, -(-sum(held.values()) // LINKED_PER_TASK))
    linked = linked.coalesce(tasks)
    room = {s: total // shards + (s < total % shards) - held.get(s, 0) for s in range(shards)}
    cut = None
    while True:
        here = materialize(linked.groupBy(*key, "copies", "shard").agg(F.count(F.lit(1)).alias("held")).coalesce(tasks))
        # Documents outside the shard that holds most of their group.
        apart = here.groupBy(*key, "copies").agg(F.max("held").alias("most")).agg(F.sum(F.col("copies") - F.col("most"))).first()[0] or 0
        if not apart or cut is not None and 2 * apart > cut:
            break
        cut = apart
        # Ties fall differently for each group, so they don't all ask for the same shard.
        rank = F.struct("held", F.xxhash64("text_hash", "shard").alias("tie"), "shard")
        best = here.groupBy(*key).agg(F.max(rank).alias("best"))
        moves = here.join(best, key).filter(F.col("best") > rank).select(*key, "shard", (F.col("shard") * shards + F.col("best.shard")).alias("way"))
        asking = _place_in(lookup_join(linked, moves, [*key, "shard"]), "way", [*key, "position"], shards * shards, "turn")
        admitted = within_quotas({divmod(way, shards): n for way, n in _counts(asking, "way").items()}, room)
        for (source, target), n in admitted.items():
            room[source] += n
            room[target] -= n
        quota = _by_shard({source * shards + target: n for (source, target), n in admitted.items()}, shards * shards)
        moved = asking.filter(F.col("turn") < F.get(quota, F.col("way"))).select("position", (F.col("way") % shards).alias("to"))
        linked = materialize(linked.join(moved, "position", "left").select(
            *key, "copies", "position", F.coalesce("to", "shard").alias("shard")).coalesce(tasks))

    # Split groups give back their places and get others as a whole.
    split = here.groupBy(*key, "copies").agg(F.count("shard").alias("parts")).filter("parts > 1").drop("parts")
    split = with_position(split, ["copies", *key], "turn")
    settled = linked.join(split.select(*key), key, "left_anti")
    held = _counts(settled, "shard")
    room = {s: total // shards + (s < total % shards) - held.get(s, 0) for s in range(shards)}
    sizes = {r["copies"]: (r["first"], r["groups"]) for r in split.groupBy("copies").agg(F.min("turn").alias("first"), F.count("turn").alias("groups")).collect()}
    places = whole_places({size: groups for size, (_, groups) in sizes.items()}, room)
    listed = F.from_json(F.lit(json.dumps({size: {"first": sizes[size][0], "ends": ends} for size, ends in places.items()})),
                         "map<string,struct<first:bigint,ends:array<struct<until:bigint,shard:int>>>>")
    own = F.try_element_at(listed, F.col("copies").cast("string"))
    split = split.withColumn("shard", F.get(F.filter(own["ends"], lambda end: end["until"] > F.col("turn") - own["first"]), 0)["shard"])
    placed = lookup_join(linked.select(*key, "position"), split.filter("shard is not null").select(*key, "shard"), key)
    placed = materialize(settled.select("position", "shard").unionByName(placed.select("position", "shard")))

    # What is left stands in groups, so that a group larger than a shard fills neighbouring ones.
    single = with_position(rows.join(placed, "position", "left_anti"), [*key, "position"], "turn")
    ends, end = [], 0
    for s in range(shards):
        end += room[s]
        ends.append(end)
    shard = F.size(F.filter(F.array(*[F.lit(e).cast("long") for e in ends]), lambda e: e <= F.col("turn")))
    placed = single.withColumn("shard", shard).drop("turn").unionByName(rows.join(placed, "position"))
    return _place_in(placed, "shard", ["position"], shards, "slot").select("doc_id", "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put the ``documents`` table into 40 shards of equal row counts."""
    return assign_shards(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
