"""Scoring and rules: hand-built accounts, both deviations, both strategies,
the salted lookup join, and an independent model in plain Python."""

import random
import statistics

import pytest
from ledgerwatch.operators.rules import HIGH_AMOUNT_LABEL, Z_SCORE_LABEL
from ledgerwatch.operators.scoring import score_transactions
from ledgerwatch.plans.transactions import lenient_detection

TXN_SCHEMA = ("src_file string, src_line long, txn_time string, txn_id string, account_id string, "
              "amount string, merchant string, txn_type string, location string")


def scoring_cases():
    """Accounts built so each rule fires (or not) in a known way."""
    groups = {
        "HIGH": [100] * 11 + [1000],
        "LOW": [1000] * 11 + [100],
        "BOTH": [100] * 11 + [60000],
        "DDOF": [100] * 10 + [140, 200],
        "N11": [100] * 10 + [110],
        "CONST": [0.1] * 12,
        "SINGLE": [75000],
        "LIMIT": [50000, 50000.01],
        "NEG": [-60000],
        "HUGE": [12345678.9],
    }
    rows, line = [], 1
    for account, amounts in groups.items():
        for a in amounts:
            line += 1
            rows.append(("f.csv", line, "01-01-2024 00:00", f"T{line}", account, repr(float(a)), "m", "purchase", "x"))
    # NULL and '' pool into one account.
    for i, a in enumerate([100] * 11 + [1000]):
        line += 1
        rows.append(("f.csv", line, "01-01-2024 00:00", f"T{line}", None if i % 2 else "", repr(float(a)), "m", "fee", "x"))
    # Unusable amounts are dropped before scoring.
    for bad in ["abc", None, "NaN", ""]:
        line += 1
        rows.append(("f.csv", line, "01-01-2024 00:00", f"T{line}", "HIGH", bad, "m", "fee", "x"))
    return rows


@pytest.fixture(scope="module")
def txn(spark):
    return spark.createDataFrame(scoring_cases(), TXN_SCHEMA)


def test_salted_join_gives_same_result(txn):
    plain = lenient_detection(txn, broadcast_bytes=-1, rows_per_task=1).collect()
    broadcast = lenient_detection(txn).collect()
    key = lambda r: (r["src_line"], r["reason"])
    assert sorted(plain, key=key) == sorted(broadcast, key=key)


def test_reasons_and_labels(txn):
    rows = {r["account_id"]: r for r in lenient_detection(txn).collect()}
    assert rows["LOW"]["reason"] == "Transaction amount 100.0 (z-score: 3.18) is unusual."
    assert rows["BOTH"]["anomaly_types"] == [Z_SCORE_LABEL, HIGH_AMOUNT_LABEL]
    assert rows["BOTH"]["reason"] == (
        "Transaction amount 60000.0 (z-score: 3.18) is unusual.; Transaction amount 60000.0 exceeds threshold."
    )
    assert rows["HUGE"]["reason"] == "Transaction amount 1.23456789E7 exceeds threshold."
    assert rows["LIMIT"]["amount"] == 50000.01
    assert "NEG" not in rows and "CONST" not in rows


def test_population_flags_are_a_superset(txn):
    sample = {r["src_line"] for r in lenient_detection(txn, ddof=1).collect()}
    population = {r["src_line"] for r in lenient_detection(txn, ddof=0).collect()}
    assert sample <= population


def test_scores_match_python_statistics(spark):
    rng = random.Random(5)
    rows = []
    for account in range(30):
        n = rng.randint(1, 40)
        base = rng.uniform(1, 500)
        for i in range(n):
            amount = base * rng.lognormvariate(0, 0.5) * (12 if rng.random() < 0.03 else 1)
            rows.append(("f", len(rows), "t", f"T{len(rows)}", f"A{account}", f"{amount:.2f}", "m", "x", "y"))
    df = spark.createDataFrame(rows, TXN_SCHEMA)
    by_account: dict[str, list[float]] = {}
    for r in rows:
        by_account.setdefault(r[4], []).append(float(r[5]))
    for ddof, dev in [(1, statistics.stdev), (0, statistics.pstdev)]:
        scored = score_transactions(df, ddof=ddof).collect()
        for r in scored:
            values = by_account[r["account_id"]]
            sd = dev(values) if len(values) > 1 else (None if ddof == 1 else 0.0)
            mean = statistics.fmean(values)
            assert r["mean"] == pytest.approx(mean, rel=1e-12)
            if sd is None:
                assert r["stddev"] is None and r["zscore"] == 0.0
            else:
                assert r["stddev"] == pytest.approx(sd, rel=1e-9, abs=1e-12)
                expected = (r["amount"] - mean) / sd if sd > 0 else 0.0
                assert r["zscore"] == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_result_survives_repartitioning(txn):
    a = sorted(lenient_detection(txn).select("src_line", "reason").collect())
    b = sorted(lenient_detection(txn.repartition(7)).select("src_line", "reason").collect())
    assert a == b
