from pyspark.sql import functions as F

from creditlens.functions.columns import acct_key, app_key, keyed_uniform, null_sum, parse_number, plain_number


def test_parse_number_handles_sheet_text(spark):
    rows = [("1,234.50",), ("(427.20)",), ("-",), ("#N/A",), ("",), (" 802 ",), (None,), ("1.5e3",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_number("t")).collect()]
    assert got == [1234.5, -427.2, None, None, None, 802.0, None, 1500.0]


def test_plain_number_accepts_digits_and_one_point(spark):
    rows = [("45",), ("45.5",), ("45%",), ("1,234",), ("N/A",), ("1.2.3",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(plain_number("t")).collect()]
    assert got == [45.0, 45.5, None, None, None, None, None]


def test_keys_strip_spaces_dashes_and_zeros(spark):
    df = spark.createDataFrame([("01-23 45", "000123 "), ("  ", "0"), (None, None)], "a string, n string")
    got = df.select(acct_key("a"), app_key("n")).collect()
    assert [tuple(r) for r in got] == [("012345", "123"), (None, ""), (None, None)]


def test_null_sum_skips_missing_terms(spark):
    df = spark.createDataFrame([(1.0, None), (None, None), (2.0, 3.0)], "a double, b double")
    assert [r[0] for r in df.select(null_sum("a", "b")).collect()] == [1.0, None, 5.0]


def test_keyed_uniform_is_deterministic_and_in_range(spark):
    df = spark.range(2000).select(keyed_uniform(F.lit("s"), F.col("id")).alias("u"))
    a = [r.u for r in df.collect()]
    b = [r.u for r in df.repartition(7).orderBy(F.monotonically_increasing_id()).collect()]
    assert all(0.0 <= u < 1.0 for u in a)
    assert sorted(a) == sorted(b)
    assert 0.4 < sum(a) / len(a) < 0.6
