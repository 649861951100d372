"""Connected components of a link table, by repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.session import materialize


#: Links that one task handles; small tables need no more tasks than that.
ROWS_PER_TASK = 200_000


def _are_stars(links: DataFrame) -> bool:
    """Whether every node of ``links`` is either a centre or linked with one centre only."""
    nodes = links.select("a").unionByName(links.select(F.col("b").alias("a")).distinct())
    return nodes.groupBy("a").agg(F.count("a").alias("n")).filter("n > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for all nodes of ``links`` (``a``, ``b``).

    Alternates two steps until only stars are left: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. Links turn
    into stars around the smallest node in about log(n) rounds. Both steps are
    a grouped minimum, which is combined before the shuffle, and an equi-join.
    """
    links = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    tasks = max(8, -(-links.count() // ROWS_PER_TASK))
    links = links.coalesce(tasks)
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = materialize(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct().coalesce(tasks))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialize(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct().coalesce(tasks))
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
