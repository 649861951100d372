"""Jobs that want few rows of a large table shuffle few whole rows. All transactions are made up for the tests."""

import pytest

from ledgerwatch.operators import joins
from ledgerwatch.plans import alerts, transactions
from ledgerwatch.streaming import detection

RAW = "src_file string, src_line long, txn_time string, txn_id string, account_id string, amount string, merchant string, txn_type string, location string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Forty accounts with twelve transactions, a month apart; one amount stands out, one transaction comes twice, and three follow each other."""
    rows = [("f1", 12 * a + i, f"{a % 28 + 1:02}-{i + 1:02}-2024 10:00", f"t{a}-{i}", f"AC{a}", "900" if (a, i) == (7, 3) else f"{100 + i}", "M", "purchase", "Ulm")
            for a in range(40) for i in range(12)]
    rows += [("f2", 1, *rows[5][2:]), *[("f2", 2 + i, f"01-01-2024 10:{10 + i}", f"u{i}", "AC0", "100", "M", "purchase", "Ulm") for i in range(2)]]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, RAW).write.parquet(f"{folder}/txn_raw.parquet")
    return folder


@pytest.fixture
def whole_rows(spark, monkeypatch):
    """The numbers of whole rows that shuffle joins were given, where no table is broadcast for its size."""
    seen, join = [], joins._salted_join

    def counted(facts, *args):
        seen.extend([facts.count()] if "merchant" in facts.columns else [])
        return join(facts, *args)

    monkeypatch.setattr(joins, "_salted_join", counted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield seen
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("job, rows", [
    (transactions.lenient_detection_job, 1),
    (transactions.lenient_detection_population, 1),
    (transactions.anomaly_detail_text, 1),
    (detection.streaming_lenient_detection, 1),
    (detection.streaming_label_counts, 2),
    (alerts.anomaly_rate_report, None),
])
def test_only_anomalies_are_joined_as_whole_rows(spark, tables, whole_rows, job, rows):
    found = job(spark, tables)
    assert max(whole_rows) == 1
    assert rows in (None, found.count())


@pytest.mark.parametrize("job", [transactions.anomaly_detail_text, alerts.anomaly_rate_report])
def test_ordinary_amounts_are_not_shuffled(spark, tables, whole_rows, monkeypatch, job):
    seen, join = [], joins._salted_join
    monkeypatch.setattr(joins, "_salted_join", lambda facts, *args: (seen.append(facts.count()), join(facts, *args))[1])
    job(spark, tables).collect()
    assert seen == [1, 1]


@pytest.mark.parametrize("limits", [{}, {"z_threshold": 1.0, "amount_threshold": 300.0}, {"z_threshold": 0.0}, {"z_threshold": -1.0}])
def test_every_flagged_amount_is_found_by_its_cell(spark, limits):
    """Amounts of all sizes and signs, equal ones, single ones, and some whose sums or squares are too large for a number."""
    groups = {"A": [*range(90, 120), 5000], "B": [*range(-120, -90), -5000], "C": [0.001 * i for i in range(30)] + [-9.5, 9.5], "D": [60000] * 3, "E": [7], "F": [50001],
              "G": [1.7e308, 1.7e308, -1.7e308, 5], "H": [1e200, 2e200, 3], "": [10] * 20 + [10.01], None: [10] * 20}
    rows = [("f1", i, None, None, account, repr(amount), None, None, None) for i, (account, amount) in enumerate((k, v) for k, values in groups.items() for v in values)]
    txn = spark.createDataFrame([*rows, ("f1", 999, None, None, "A", "none", None, None, None)], RAW)
    found = [sorted(r["src_line"] for r in transactions.lenient_detection(txn, broadcast_bytes=size, **limits).select("src_line").collect()) for size in (1 << 30, -1)]
    assert found[0] == found[1] and len(found[0]) >= 8


def test_rows_of_one_large_account_are_stored_by_several_tasks(spark, tmp_path):
    rows = [("f1", i, "01-01-2024 10:00", f"t{i}", "AC1", "100", "M", "purchase", "Ulm") for i in range(200)]
    spark.createDataFrame(rows, RAW).coalesce(1).write.parquet(f"{tmp_path}/txn_raw.parquet")
    merge_small = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge_small)
    spark.conf.set(merge_small, "false")  # 200 rows would go to one task
    try:
        detection.streaming_label_counts(spark, str(tmp_path), f"{tmp_path}/state")
    finally:
        spark.conf.set(merge_small, before)
    stored = spark.read.parquet(f"{tmp_path}/state/rows")
    assert stored.count() == 200 and len(stored.inputFiles()) > 1


def test_may_match_loses_no_key(spark):
    facts = spark.range(20000).selectExpr("nullif(id, 7) AS k", "cast(id AS string) AS t")
    keys = facts.filter("k % 3 = 0 OR k IS NULL")
    marked = joins.may_match(facts, keys, ["k", "t"], "likely")
    assert marked.count() == 20000 and marked.join(keys, "t", "left_semi").filter("NOT likely").count() == 0
    assert marked.filter("likely").count() < keys.count() + 50
    assert joins.may_match(facts, keys.limit(0), ["k"], "likely").filter("likely").count() == 0
