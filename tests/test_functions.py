import datetime as dt
import math

from pyspark.sql import functions as F

from denryu.functions import clean_numeric, clock_label_ts, composite_code, lenient_datetime, slot_code_ts, stable_id


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v")).alias("x")).collect()]


def test_clean_numeric(spark):
    values = ["1,234.5", "12　345", " -5 ", "abc", "1d", "0x1p3", "", "-", "－", "１２", None, "NaN", "-Infinity", "1e3", ".5"]
    out = one_col(spark, values, clean_numeric)
    assert out[:3] == [1234.5, 12345.0, -5.0]
    assert out[3:11] == [None] * 8
    assert math.isnan(out[11])
    assert out[12] == float("-inf")
    assert out[13:] == [1000.0, 0.5]


def test_slot_code_ts(spark):
    rows = [("2025/04/01", "1"), ("2025/04/01", "48"), ("2025/04/01", "49"), ("2025-4-1", " 0 "),
            (" 2025/4/1 ", "2"), ("2025/02/30", "1"), ("2025/04/01", "abc"), ("2025.04.01", "1"),
            ("2025/04/01", "5200000000"), ("2025/04/01", "-5200000000"), ("2025/04/01", "9" * 18), ("2025/04/01", "9" * 40)]
    df = spark.createDataFrame(rows, "d string, c string")
    ts, err = slot_code_ts("d", "c")
    got = [(r[0], r[1]) for r in df.select(ts, err).collect()]
    assert got[0] == (dt.datetime(2025, 4, 1, 0, 0), False)
    assert got[1] == (dt.datetime(2025, 4, 1, 23, 30), False)
    assert got[2] == (dt.datetime(2025, 4, 2, 0, 0), False)
    assert got[3] == (dt.datetime(2025, 3, 31, 23, 30), False)
    assert got[4] == (dt.datetime(2025, 4, 1, 0, 30), False)
    assert got[5:] == [(None, True)] * 7


def test_clock_label_ts(spark):
    rows = [("2026/03/31", "24:00"), ("2026/03/15", "00:30"), ("2026/03/15", "01:00[kWh]"), ("2026/03/15", "24:30"),
            ("2026/03/15", "0:30"), ("2026/03/15", "12:3"), ("2026/03/15", "25:00"), ("bad", "00:00")]
    df = spark.createDataFrame(rows, "d string, l string")
    ts, err = clock_label_ts("d", "l")
    got = [(r[0], r[1]) for r in df.select(ts, err).collect()]
    assert got[0] == (dt.datetime(2026, 4, 1), False)
    assert got[1] == (dt.datetime(2026, 3, 15, 0, 30), False)
    assert got[2] == (dt.datetime(2026, 3, 15, 1, 0), False)
    assert got[3:] == [(None, True)] * 5


def test_lenient_datetime(spark):
    values = ["2026/03/15 03:00", "2026-03-15  3:05", "2026/03/15　03:00", "2026/03/15 03:00:10", "", None, "x"]
    out = one_col(spark, values, lenient_datetime)
    assert out[:3] == [dt.datetime(2026, 3, 15, 3, 0), dt.datetime(2026, 3, 15, 3, 5), dt.datetime(2026, 3, 15, 3, 0)]
    assert out[3:] == [None] * 4


def test_composite_code_and_ids(spark):
    df = spark.createDataFrame([("北海道", "275kV", "北本"), ("北海道", None, "x"), ("a|b", "c", "d"), ("a", "b|c", "d")],
                               "a string, v string, l string")
    codes = [r[0] for r in df.select(composite_code("a", "v", "l")).collect()]
    assert codes[:2] == ["北海道|275kV|北本", None]
    ids = [r[0] for r in df.select(stable_id("a", "v", "l")).collect()]
    assert ids[2] != ids[3]
    assert all(i is None or i > 0 for i in ids)


def test_slot_codes_have_no_cap(spark):
    codes = ["0000000000000000001", "60000000", "999999999999", "9" * 30]
    ts, err = slot_code_ts("d", "c")
    got = spark.createDataFrame([("2025/04/01", c) for c in codes], "d string, c string").select(ts.cast("string").alias("ts"), err.alias("err")).collect()
    assert got[0]["ts"] == "2025-04-01 00:00:00" and got[1]["ts"].startswith("5447") and [r["err"] for r in got] == [False, False, True, True]


def test_text_with_line_ends_is_cleaned_before_it_is_read(spark):
    ends = ["", "\n", "\r\n", "\x85", "\u2028"]
    assert one_col(spark, [f"12{e}" for e in ends], clean_numeric) == [12.0] * 5
    labels = [f"00:30{e}" for e in ends]
    assert one_col(spark, labels, lambda c: clock_label_ts(F.lit("2026/03/15"), c)[0]) == [dt.datetime(2026, 3, 15, 0, 30)] * 5


def test_plain_numbers_are_read_without_cleaning(spark):
    """Cleaning costs more than reading, so it comes second."""
    plan = spark.createDataFrame([], "v string").repartition(2).select(clean_numeric("v"))._jdf.queryExecution().analyzed().toString()
    assert plan.index("RLIKE") < plan.index("translate(")
