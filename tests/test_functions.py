import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bodega.functions.math import bucketize, safe_divide
from bodega.functions.parse import parse_int_text, parse_price, parse_strict_decimal, parse_timestamp, parse_timestamps
from bodega.functions.text import GENDER_MAP, GENDER_MAP_STAR, NA_TOKENS, normalize_code, null_tokens, recode, route_label, strip_text
from bodega.plans.flight_model import AGE_BANDS, AGE_BAND_DEFAULT


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_na_tokens_become_null(spark):
    df = one_col(spark, list(NA_TOKENS) + ["NAN", " NA", "ok"])
    out = [r[0] for r in df.select(null_tokens(F.col("v"))).collect()]
    assert out[: len(NA_TOKENS)] == [None] * len(NA_TOKENS)
    assert out[len(NA_TOKENS):] == ["NAN", " NA", "ok"]


def test_gender_recode_is_exact(spark):
    df = one_col(spark, ["masculino", "MASCULINO", "nb", " m", None])
    normal = [r[0] for r in df.select(recode(F.col("v"), GENDER_MAP)).collect()]
    star = [r[0] for r in df.select(recode(F.col("v"), GENDER_MAP_STAR)).collect()]
    assert normal == ["M", "MASCULINO", "nb", " m", None]
    assert star == ["M", "MASCULINO", "NB", " m", None]


def test_parse_price_rules(spark):
    df = one_col(spark, ["120,50", "1,234", "1.234,56", "0,125", "1e2", "12d", "$5", " 89.90 ", "1.015", "0.545", None])
    out = [r[0] for r in df.select(parse_price(F.col("v"))).collect()]
    assert out == [
        Decimal("120.50"), Decimal("1.23"), None, Decimal("0.12"), Decimal("100.00"), None, None,
        Decimal("89.90"), Decimal("1.01"), Decimal("0.55"), None,
    ]


def test_parse_timestamp_layouts(spark):
    values = [
        "03/04/2025 10:30", "04-25-2025 10:30 PM", "2025-03-04", "31/02/2025", "TBD",
        "12-08-2025 04:20 PM", "16-06-2025 12:10 AM", "2024-07-26 21:10:00", "00/00/0000", "2024-13-45",
    ]
    df = one_col(spark, values)
    single = [r[0] for r in df.select(parse_timestamp(F.col("v"))).collect()]
    staged = [r[0] for r in parse_timestamps(df, ["v"]).collect()]
    expected = [
        dt.datetime(2025, 4, 3, 10, 30), dt.datetime(2025, 4, 25, 22, 30), dt.datetime(2025, 3, 4), None, None,
        dt.datetime(2025, 8, 12, 16, 20), dt.datetime(2025, 6, 16, 0, 10), dt.datetime(2024, 7, 26, 21, 10), None, None,
    ]
    assert single == expected
    assert staged == expected


def test_timestamp_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this date does not exist in New York (daylight-saving gap).
        out = one_col(spark, ["2024-03-10 02:30:00"]).select(parse_timestamp(F.col("v"))).head()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert out == dt.datetime(2024, 3, 10, 2, 30)


def test_integer_text(spark):
    df = one_col(spark, ["45", "45.0", "45.9", "abc", "12d", None])
    assert [r[0] for r in df.select(parse_int_text(F.col("v"))).collect()] == [45, 45, 45, None, None, None]


def test_strict_decimal(spark):
    df = one_col(spark, ["12,50", "12.50", "3", "1,234"])
    comma = [r[0] for r in df.select(parse_strict_decimal(F.col("v"), ",")).collect()]
    point = [r[0] for r in df.select(parse_strict_decimal(F.col("v"), ".")).collect()]
    assert comma == [Decimal("12.50"), None, Decimal("3.00"), None]
    assert point == [None, Decimal("12.50"), Decimal("3.00"), None]


def test_codes_and_route_label(spark):
    df = spark.createDataFrame([(" q2\t", "bbb"), (" aa ", None)], "a string, b string")
    out = df.select(normalize_code(F.col("a")), route_label(normalize_code(F.col("a")), F.col("b"))).collect()
    assert [tuple(r) for r in out] == [("Q2", "Q2 -> bbb"), ("AA", None)]


def test_age_bands(spark):
    df = one_col(spark, [17, 18, 30, 31, 45, 46, 60, 61, None], "int")
    out = [r[0] for r in df.select(bucketize(F.col("v"), AGE_BANDS, AGE_BAND_DEFAULT)).collect()]
    assert out == ["Menor de 18", "18 - 30", "18 - 30", "31 - 45", "31 - 45", "46 - 60", "46 - 60", "Mayor de 60", "Mayor de 60"]


def test_safe_divide(spark):
    df = spark.createDataFrame([(1.0, 0.0), (None, 2.0), (3.0, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(safe_divide(F.col("a"), F.col("b"), 0.0)).collect()] == [0.0, 0.0, 1.5]


def test_strip_text_removes_all_unicode_white_space(spark):
    """The same characters as white space in a Unicode-aware pattern, at both ends only."""
    chars = spark.range(1, 0xD800).select(F.expr("decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE')").alias("c"))
    text = F.concat("c", F.lit("a"), "c", F.lit("b"), "c")
    assert chars.where(strip_text(text) != F.regexp_replace(text, r"(?U)^\s+|\s+$", "")).count() == 0
