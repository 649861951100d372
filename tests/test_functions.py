"""Column functions: amount cleaning, strict numbers and times, field splitting."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerwatch.functions import (
    clean_amount,
    csv_fields,
    drop_trailing_cr,
    finite_decimal,
    is_blank,
    parse_bar_time,
    parse_day_first,
    strict_amount,
    tsv_fields,
    whole_int32,
)


def _values(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("t"))).collect()]


def test_clean_amount_lenient_rules(spark):
    texts = ["1,234.50", "1.234,56", " 12 ", "1e3", "-114.15", "+5", ".5", "7.",
             None, "", "NaN", "Infinity", "-Infinity", "$5.00", "47.33 USD", "abc", "N/A",
             "--", "12.5.3", "12d", "0x10", "1e400", "\t8\n"]
    expected = [1234.5, 1.23456, 12.0, 1000.0, -114.15, 5.0, 0.5, 7.0,
                None, None, None, None, None, None, None, None, None,
                None, None, None, None, None, 8.0]
    assert _values(spark, texts, clean_amount) == expected


def test_strict_amount_rejects_commas(spark):
    texts = ["1,234.50", " 12 ", "1e3", "1.234,56", "", None, "NaN"]
    assert _values(spark, texts, strict_amount) == [None, 12.0, 1000.0, None, None, None, None]


def test_finite_decimal_and_whole_numbers(spark):
    assert _values(spark, ["0.33929", "NaN", "", " 1", "1e5"], finite_decimal) == [0.33929, None, None, None, 100000.0]
    assert _values(spark, ["214", "+3", "-7", "2147483648", "1.0", "", "12a"], whole_int32) == [214, 3, -7, None, None, None, None]


def test_day_first_times_are_strict(spark):
    texts = ["13-01-2023 08:00", " 02-01-2023 08:00  ", "32-01-2024 08:00", "1-1-2024 8:05",
             "01-01-2024 08:00:30", "2024-01-01 08:00", "junk", "", None, "29-02-2023 10:00",
             "29-02-2024 10:00", "01-13-2024 10:00", "01-01-2024 24:00", "01-01-2024 23:60"]
    expected = [dt.datetime(2023, 1, 13, 8, 0), dt.datetime(2023, 1, 2, 8, 0), None, None,
                None, None, None, None, None, None,
                dt.datetime(2024, 2, 29, 10, 0), None, None, None]
    assert _values(spark, texts, parse_day_first) == expected


def test_bar_times_in_both_layouts(spark):
    texts = ["2024.03.22 00:30", "2024-03-22 00:30:15", "2024-03-22 00:30", "2024.13.01 00:00",
             "time", "2024-02-30 10:00:00", "2024-01-01 10:00:60"]
    expected = [dt.datetime(2024, 3, 22, 0, 30), dt.datetime(2024, 3, 22, 0, 30, 15), None, None, None, None, None]
    assert _values(spark, texts, parse_bar_time) == expected


def test_csv_fields_follow_quoting_rules(spark):
    lines = ['a,,"b,""c""",d', ",,,,,,", '" 01-01-2024 08:00 ",x', 'Telnorul "Express",z', "one"]
    got = _values(spark, lines, csv_fields)
    assert got[0] == ["a", None, 'b,"c"', "d"]
    assert got[1] == [None] * 7
    assert got[2] == [" 01-01-2024 08:00 ", "x"]
    assert got[3] == ['Telnorul "Express"', "z"]
    assert got[4] == ["one"]


def test_csv_fields_long_quoted_field(spark):
    # A made-up payment descriptor far longer than any regex stack would allow.
    long_text = "x" * 20000 + '""' + "y" * 20000
    got = _values(spark, [f'"{long_text}",b'], csv_fields)[0]
    assert got == ["x" * 20000 + '"' + "y" * 20000, "b"]


def test_line_helpers(spark):
    assert _values(spark, ["a\r", "a\r\r", "a", "", None], drop_trailing_cr) == ["a", "a\r", "a", "", None]
    assert _values(spark, ["", "  ", "\t", "a", " a "], is_blank) == [True, True, True, False, False]
    assert _values(spark, ["a\tb\t\tc\t"], tsv_fields)[0] == ["a", "b", None, "c", None]


def test_csv_fields_with_empty_leading_fields(spark):
    got = _values(spark, [",TXN1,AC1,5.0,m,t,l", ",,AC1"], csv_fields)
    assert got[0] == [None, "TXN1", "AC1", "5.0", "m", "t", "l"]
    assert got[1] == [None, None, "AC1"]


def test_times_do_not_depend_on_session_time_zone(spark):
    texts = ["10-03-2024 02:30", "31-03-2024 02:30", "2024.11.03 01:30"]
    before = _values(spark, texts[:2], parse_day_first) + _values(spark, texts[2:], parse_bar_time)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = _values(spark, texts[:2], parse_day_first) + _values(spark, texts[2:], parse_bar_time)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 31, 2, 30), dt.datetime(2024, 11, 3, 1, 30)]
