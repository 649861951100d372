"""Versioned state for streaming jobs.

A streaming job keeps its own folder:

* ``progress/`` - Structured Streaming's checkpoint (offsets and commits), so a
  restarted job resumes exactly after the last committed micro-batch;
* ``rows/`` and ``results/`` - the stored rows and answers of each micro-batch,
  partitioned by a key part (or month) and the batch id;
* ``<state>/v=<id>/`` - a full version of a small state table (per-account
  moments, per-file validity, the index of current answers) after micro-batch
  ``<id>``.

Each micro-batch overwrites only its own partitions and ``v=<id>`` folders,
and builds ``v=<id>`` from the previous version, so replaying a batch after a
failure rewrites the same files: no input is lost or counted twice. Readers
use the newest complete version.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def versions(spark: SparkSession, folder: str, prefix: str = "v=") -> list[int]:
    """The version numbers present under ``folder`` (``v=<n>`` sub-folders)."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[len(prefix):]))
    return sorted(found)


def latest_version(spark: SparkSession, folder: str, below: int | None = None) -> int | None:
    found = [v for v in versions(spark, folder) if below is None or v < below]
    return found[-1] if found else None


def version_path(folder: str, version: int) -> str:
    return os.path.join(folder, f"v={version}")




# ---------------------------------------------------------------- moments

def batch_moments(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per key: count, mean, sum of squared deviations (M2), smallest and largest ``value``."""
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.count(v).cast("long").alias("n"), F.avg(v).alias("mean"),
        F.when(F.min(v) == F.max(v), F.lit(0.0)).otherwise(F.var_pop(v) * F.count(v)).alias("m2"),
        F.min(v).alias("low"), F.max(v).alias("high"),
    )


def _combine(a: Column, b: Column) -> Column:
    n = a["n"] + b["n"]
    delta = b["mean"] - a["mean"]
    mean = a["mean"] + delta * b["n"] / n
    m2 = a["m2"] + b["m2"] + delta * delta * a["n"] * b["n"] / n
    low, high = F.least(a["low"], b["low"]), F.greatest(a["high"], b["high"])
    # Equal values have no deviation; the formula would leave a rounding error.
    m2 = F.when(low == high, F.lit(0.0)).otherwise(m2)
    return F.struct(n.alias("n"), mean.alias("mean"), m2.alias("m2"), low.alias("low"), high.alias("high"))


def merge_moments(previous: DataFrame | None, current: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine two moment tables key by key (Chan's parallel formulas).

    Both tables have at most one row per key, so each key folds at most two
    entries; NULL keys group together.
    """
    both = current if previous is None else previous.unionByName(current)
    grouped = both.groupBy(*keys).agg(
        F.collect_list(F.struct("n", "mean", "m2", "low", "high")).alias("_parts")
    )
    first = F.col("_parts")[0]
    rest = F.slice(F.col("_parts"), 2, 2)
    folded = F.aggregate(rest, first, _combine)
    return grouped.select(*keys, folded["n"].alias("n"), folded["mean"].alias("mean"), folded["m2"].alias("m2"),
                          folded["low"].alias("low"), folded["high"].alias("high"))


def deviation(n: Column, m2: Column, ddof: int) -> Column:
    """Standard deviation from moments: sample (NULL for one row) or population."""
    if ddof == 1:
        return F.when(n > 1, F.sqrt(F.greatest(m2, F.lit(0.0)) / (n - 1)))
    return F.when(n > 0, F.sqrt(F.greatest(m2, F.lit(0.0)) / n))
