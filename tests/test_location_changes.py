"""Location changes, with expected rows worked out by hand."""

from ledgerwatch.plans.transactions import location_changes

SCHEMA = "src_file string, src_line long, txn_time string, txn_id string, account_id string, amount string, location string"


def test_changes_are_found_in_time_order_across_days(spark):
    rows = [
        ("f", 5, "03-01-2024 09:00", "t5", "a", "1", "York"),
        ("f", 2, "01-01-2024 09:00", "t2", "a", "x", "York"),
        ("f", 3, "01-01-2024 10:00", "t3", "a", "1", "Leeds"),
        ("f", 3, "01-01-2024 10:00", "t3", "a", "1", "Leeds"),  # delivered again
        ("f", 4, "01-13-2024 11:00", "t4", "a", "1", "Hull"),  # no such month
        ("f", 6, "02-01-2024 09:00", "t6", "a", "1", None),
        ("f", 7, "02-01-2024 09:00", "t7", "b", "1", "Bath"),
        ("f", 8, "02-01-2024 10:00", "t8", "", "1", "Bath"),
        ("f", 9, "02-01-2024 11:00", "t9", "", "1", "Hull"),
    ]
    found = location_changes(spark.createDataFrame(rows, SCHEMA).repartition(4)).orderBy("src_line").collect()
    assert [(r["txn_id"], r["previous_location"], str(r["previous_time"])) for r in found] == [
        ("t3", "York", "2024-01-01 09:00:00"), ("t5", "Leeds", "2024-01-01 10:00:00")]
