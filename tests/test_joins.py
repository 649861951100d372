"""The skew-safe lookup join and the key filter, on both of their paths."""

import pytest

from ledgerwatch.operators.joins import keep_keys, lookup_join


@pytest.fixture(scope="module")
def facts(spark):
    rows = [("hot", i) for i in range(50)] + [("a", 1), ("b", 2), (None, 3), (None, 4), ("c", 5)]
    return spark.createDataFrame(rows, "k string, v int")


@pytest.mark.parametrize("options", [{}, {"broadcast_bytes": -1, "rows_per_task": 4}])
def test_lookup_join_matches_null_keys_and_splits_hot_keys(spark, facts, options):
    table = spark.createDataFrame([("hot", 50, "H"), ("a", 1, "A"), (None, 2, "N"), ("z", 0, "Z")],
                                  "k string, n long, label string")
    inner = sorted((r["k"] or "", r["v"], r["label"]) for r in lookup_join(facts, table, ["k"], **options).collect())
    assert inner == sorted([("hot", i, "H") for i in range(50)] + [("a", 1, "A"), ("", 3, "N"), ("", 4, "N")])
    left = lookup_join(facts, table, ["k"], how="left", **options).collect()
    assert len(left) == 55 and {r["label"] for r in left if r["k"] in ("b", "c")} == {None}


@pytest.mark.parametrize("bound", [None, -1])
def test_keep_keys(spark, facts, bound):
    keys = spark.createDataFrame([("a",), (None,), ("a",)], "k string")
    kept = sorted(r["v"] for r in keep_keys(facts, keys, ["k"], broadcast_bytes=bound).collect())
    dropped = keep_keys(facts, keys, ["k"], how="left_anti", broadcast_bytes=bound).count()
    assert kept == [1, 3, 4] and dropped == 52
