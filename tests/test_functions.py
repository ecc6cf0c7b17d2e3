"""Column builders on small invented inputs, including NULLs, padding and odd codes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.functions import (COUNTRY_SYNONYMS, GENDER_CODES, MARITAL_CODES, PRODUCT_LINE_CODES, decode_codes,
                                 decode_normalized, derive_price, expand_codes, int_date, merge_synonyms, null_after,
                                 reconcile_amount, split_category_key, strip_char, strip_prefix, trim_spaces,
                                 whole_years_between)
from tidewater.functions.dates import decimal_length

# amount, quantity, price -> amount out, price out
MEASURE_CASES = [
    (60, 3, 20, 60, 20), (None, 3, 20, 60, 20), (-60, 3, 20, 60, 20), (0, 3, 20, 60, 20), (55, 3, 20, 60, 20),
    (60, 3, -20, 60, -20), (60, 3, 0, 0, 0), (61, 3, None, 61, 20), (-60, 3, None, None, 20),
    (None, 3, None, None, None), (60, 0, None, 60, None), (60, 0, 20, 0, 20), (60, None, 20, 60, 20),
    (61, -3, None, 61, -20), (60, -3, 20, -60, 20),
]


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


def test_measure_repairs_read_raw_columns(spark):
    df = spark.createDataFrame([c[:3] for c in MEASURE_CASES], "a int, q int, p int")
    out = df.select(reconcile_amount("a", "q", "p").alias("a2"), derive_price("p", "a", "q").alias("p2")).collect()
    assert [(r.a2, r.p2) for r in out] == [(c[3], c[4]) for c in MEASURE_CASES]


def test_decode_marital_and_gender(spark):
    vals = ["M", "M ", "m", "S", " M", "X", None, ""]
    got = [r[0] for r in one_col(spark, vals).select(decode_codes("c", MARITAL_CODES)).collect()]
    assert got == ["Married", "Married", "Married", "Single", "n/a", "n/a", "n/a", "n/a"]
    got = [r[0] for r in one_col(spark, ["M", "F", "Female", None]).select(decode_codes("c", GENDER_CODES)).collect()]
    assert got == ["Male", "Female", "n/a", "n/a"]


def test_decode_product_line_trims_both_sides(spark):
    got = [r[0] for r in one_col(spark, ["R ", " r", "S ", "Z", None, "t"]).select(
        decode_normalized("c", PRODUCT_LINE_CODES)).collect()]
    assert got == ["Road", "Road", "Other Sales", "n/a", "n/a", "Touring"]


def test_expand_gender_keeps_unknown_values_untrimmed(spark):
    got = [r[0] for r in one_col(spark, ["F ", "f", "", "  ", None, " F", "Male ", "Unknown"]).select(
        expand_codes("c", GENDER_CODES)).collect()]
    assert got == ["Female", "Female", "n/a", "n/a", "n/a", " F", "Male ", "Unknown"]


def test_merge_country_synonyms(spark):
    got = [r[0] for r in one_col(spark, [" DE ", "US", "usa", "  ", None, " Peru ", "Österreich"]).select(
        merge_synonyms("c", COUNTRY_SYNONYMS)).collect()]
    assert got == ["Germany", "United States", "United States", "n/a", "n/a", "Peru", "Österreich"]


def test_text_helpers(spark):
    df = one_col(spark, [" Ada ", "Bo\t", None])
    assert [r[0] for r in df.select(trim_spaces("c")).collect()] == ["Ada", "Bo\t", None]
    keys = one_col(spark, ["AB-CD-X-1", "AB-CD", "AB"])
    head, tail = split_category_key("c")
    assert [(r[0], r[1]) for r in keys.select(head, tail).collect()] == [("AB_CD", "X-1"), ("AB_CD", ""), ("AB", "")]
    ids = one_col(spark, ["NASCU1", "nasCU1", "CU1", "NASNAS1", "NAS", None])
    assert [r[0] for r in ids.select(strip_prefix("c", "NAS")).collect()] == ["CU1", "CU1", "CU1", "NAS1", "", None]
    assert one_col(spark, ["CU-0-1"]).select(strip_char("c", "-")).first()[0] == "CU01"


def test_int_dates(spark):
    df = one_col(spark, [20240229, None, 0, 2024013, 19991231], "int")
    got = [r[0] for r in df.select(int_date("c", min_length=8)).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, dt.date(1999, 12, 31)]
    lenient = one_col(spark, [20240230, 202401311, -2024013, 0, 20230229, 20240431], "int")
    assert [r[0] for r in lenient.select(int_date("c", on_error="null")).collect()] == [None] * 6


@pytest.mark.parametrize("bad", [20240230, 202401311, -2024013])
def test_invalid_order_date_raises(spark, bad):
    with pytest.raises(Exception):
        one_col(spark, [bad], "int").select(int_date("c", min_length=8)).collect()


@pytest.mark.parametrize("bad", [0, 20240230])
def test_invalid_ship_date_raises(spark, bad):
    with pytest.raises(Exception):
        one_col(spark, [bad], "int").select(int_date("c")).collect()


def test_decimal_length(spark):
    vals = [0, 7, 10, 9999999, 10000000, -2024013, -1]
    assert [r[0] for r in one_col(spark, vals, "int").select(decimal_length("c")).collect()] == [len(str(v)) for v in vals]


def test_future_dates_and_ages(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 1),), (dt.date(1850, 1, 1),), (dt.date(2026, 1, 2),)], "c date")
    assert [r[0] for r in df.select(null_after("c", "2026-01-01")).collect()] == [dt.date(2026, 1, 1),
                                                                                    dt.date(1850, 1, 1), None]
    births = spark.createDataFrame([(dt.date(2000, 1, 1),), (dt.date(2000, 1, 2),), (dt.date(2000, 2, 29),)], "b date")
    ages = births.select(whole_years_between("b", F.lit("2026-01-01").cast("date"))).collect()
    assert [r[0] for r in ages] == [26, 25, 25]
