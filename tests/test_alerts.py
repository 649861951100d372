"""Daily alerts and anomaly rates. All transactions are made up for the tests."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from ledgerwatch.plans import alerts

SCHEMA = "src_file string, src_line long, txn_time string, txn_id string, account_id string, amount string, merchant string, txn_type string, location string"


@pytest.fixture(scope="module")
def rows():
    r, made = random.Random(4), []
    for i in range(900):
        amount = r.lognormvariate(3, 0.3) * (9 if r.random() < 0.03 else 1)
        made.append(("f", i, f"{r.randint(1, 28):02}-{r.randint(1, 3):02}-2024 10:{i % 60:02}", f"t{i}", r.choice(["a", "b", "", None]), f"{amount:.2f}", "m", "fee", "x"))
    same = [("f", 1000 + i, f"{i + 1:02}-01-2024 09:00", f"s{i}", "same", "0.1", "m", "fee", "x") for i in range(20)]
    odd = [("f", 2000, "31-01-2024 09:00", "o1", "same", "60000", "m", "fee", "x"), ("f", 2001, "junk", "o2", "a", "60000", "m", "fee", "x"),
           ("f", 2002, "31-01-2024 09:00", "o3", "a", "NaN", "m", "fee", "x")]
    return made + same + odd


def expected(rows):
    """Scores each row against all earlier dates, one by one."""
    usable = [(*map(int, r[2][:10].split("-")[::-1]), r[4] or "", float(r[5]), r[1]) for r in rows if r[2] != "junk" and r[5] != "NaN"]
    found = {}
    for *day, account, amount, line in usable:
        history = [a for *d, other, a, _ in usable if other == account and d < day]
        sd = statistics.stdev(history) if len(history) >= 10 and len(set(history)) > 1 else 0
        z = (amount - statistics.fmean(history)) / sd if sd else 0.0
        if abs(z) > 3 or amount > 50000:
            found[line] = (len(history), pytest.approx(z, rel=1e-9))
    return found


def test_only_earlier_days_count(spark, rows):
    txn = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {r["src_line"]: (r["history_count"], r["zscore"]) for r in alerts.daily_alerts(txn, alerts.daily_account_stats(txn)).collect()}
    assert len(found) > 10 and found == expected(rows)


def test_a_nightly_run_builds_on_the_stored_days(spark, rows):
    txn = spark.createDataFrame(rows, SCHEMA)
    is_new = F.col("txn_time").substr(4, 2) == "03"
    old, new = txn.filter(~is_new), txn.filter(is_new)
    stored = alerts.daily_account_stats(old).unionByName(alerts.daily_account_stats(new))
    nightly = {(r["src_line"], r["history_count"]) for r in alerts.daily_alerts(new, stored).collect()}
    whole = alerts.daily_alerts(txn, alerts.daily_account_stats(txn)).filter(F.month("txn_time") == 3)
    assert nightly and nightly == {(r["src_line"], r["history_count"]) for r in whole.collect()}


def test_rates_add_up_in_every_dimension(spark):
    rows = [("f", i, "01-02-2024 10:00", f"t{i}", "a", "60000" if i < 2 else "10", "M" if i % 2 else "", ["Fee", " fee ", None][i % 3], None) for i in range(9)]
    rows.append(("f", 10, "junk", "t", "a", "5", "M", "fee", "Ulm"))
    rows.append(("f", 11, "01-02-2024 10:00", "t", "a", "none", "M", "fee", "Ulm"))
    found = {(r["dimension"], r["value"]): tuple(r)[2:] for r in alerts.anomaly_rates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {
        ("all", "all"): (10, 2, 0.2, 120000.0), ("month", "2024-02"): (9, 2, pytest.approx(2 / 9), 120000.0), ("month", None): (1, 0, 0.0, 0.0),
        ("txn_type", "fee"): (7, 2, pytest.approx(2 / 7), 120000.0), ("txn_type", None): (3, 0, 0.0, 0.0),
        ("merchant", "M"): (5, 1, 0.2, 60000.0), ("merchant", None): (5, 1, 0.2, 60000.0),
        ("location", "Ulm"): (1, 0, 0.0, 0.0), ("location", None): (9, 2, pytest.approx(2 / 9), 120000.0)}
