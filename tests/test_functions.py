"""Column expressions on small hand-made values, odd ones included."""

import pytest
from pyspark.sql import functions as F

from kegline.functions import (
    decimal_or_null, nfc, phone_digits, phone_e164, stamp_to_timestamp, standardize, website_host, words,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_standardize_collapses_trims_lowers_and_nulls_empty(spark):
    got = one_column(spark, ["  Port   Adley ", "PORT\tADLEY", "port\nadley", "", "   ", None, "007"], standardize)
    assert got == ["port adley", "port adley", "port adley", None, None, None, "007"]


def test_standardize_is_idempotent(spark):
    values = ["  Micro ", "brew  pub", "São  Paulo/SP", "\t", "Ábc"]
    once = one_column(spark, values, standardize)
    twice = one_column(spark, once, standardize)
    assert once == twice
    # A decomposed accent stays decomposed: no Unicode normalization here.
    assert once[-1] == "ábc"


def test_nfc_composes_accents(spark):
    assert one_column(spark, ["São Paulo", None, "plain"], nfc) == ["São Paulo", None, "plain"]


def test_decimal_or_null(spark):
    values = ["-104.99", " 39.7 ", "999.0", "1e3", "+2.5E-1", "12,5", "n/a", "-", "", "  ", None, "1.", ".5"]
    assert one_column(spark, values, decimal_or_null) == [
        -104.99, 39.7, 999.0, 1000.0, 0.25, None, None, None, None, None, None, None, None]


def test_phone_forms(spark):
    values = ["(433) 773-5041", "+1 964 742 7058", "5042939", "19647427058", "29647427058", None]
    assert one_column(spark, values, phone_digits) == [
        "4337735041", "19647427058", "5042939", "19647427058", "29647427058", None]
    assert one_column(spark, values, phone_e164) == [
        "+14337735041", "+19647427058", None, "+19647427058", None, None]


def test_website_host(spark):
    values = ["https://www.Example.example/path?x=1", "www.brassforge.example", "http://host.example:8080/",
              "  HTTP://WWW.www.example  ", "", "https://", None]
    assert one_column(spark, values, website_host) == [
        "example.example", "brassforge.example", "host.example", "www.example", None, None, None]


def test_words_keep_letters_and_digits_only(spark):
    # Emoji and punctuation never form words; each word appears once.
    got = one_column(spark, ["Hop & Barley's Brew-Pub 2 🍺 hop", "   ", None], words)
    assert sorted(got[0]) == sorted(["hop", "barley", "s", "brew", "pub", "2"])
    assert got[1] == []
    assert got[2] is None


@pytest.mark.parametrize("tz", ["UTC", "America/New_York"])
def test_stamp_reads_as_utc_whatever_the_session_zone(spark, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        got = spark.range(1).select(F.unix_timestamp(stamp_to_timestamp(F.lit("20250204060000")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 1738648800
