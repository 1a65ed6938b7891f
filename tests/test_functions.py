"""Column functions: cleaning, decimals, event times, ISO text, JSON helpers."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import as_utc, utc
from marketflow.functions import json as J
from marketflow.functions import numbers as N
from marketflow.functions import text as T
from marketflow.functions import times


def one(spark, expr, rows, schema="v string"):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("x")).collect()]


def test_symbols_strip_unicode_edges_and_upper_case(spark):
    rows = [(" btc\t",), (" eth\n",), ("　so l ",), ("ß",), ("   ",), ("",), (None,)]
    got = one(spark, T.canonical_symbol(F.col("v")), rows)
    assert got == ["BTC", "ETH", "SO L", "SS", "", "", None]


def test_cleaning_is_idempotent(spark):
    rows = [(" a b ",), ("\r\nx ",)]
    once = one(spark, T.canonical_symbol(F.col("v")), rows)
    twice = one(spark, T.canonical_symbol(T.canonical_symbol(F.col("v"))), rows)
    assert once == twice == ["A B", "X"]


def test_names_keep_case_and_inner_space(spark):
    assert one(spark, T.canonical_name(F.col("v")), [("  Bit  Coin \t",)]) == ["Bit  Coin"]


@pytest.mark.parametrize(
    "text, value, overflow",
    [
        ('"1,234.5"', Decimal("1234.50000000"), False),
        ('"1,5"', Decimal("15.00000000"), False),
        ('"1e-7"', Decimal("0.00000010"), False),
        ('"0.000000005"', Decimal("0.00000001"), False),
        ('"-0.000000005"', Decimal("-0.00000001"), False),
        ('"$5"', None, False),
        ('"NaN"', None, False),
        ('"Infinity"', None, False),
        ('"1_000"', None, False),
        ('"n/a"', None, False),
        ('""', None, False),
        ("true", None, False),
        ("null", None, False),
        ("{}", None, False),
        ("45000.5", Decimal("45000.50000000"), False),
        ("1e13", None, True),
        ('"1e300"', None, True),
        ("999999999999.999999994", Decimal("999999999999.99999999"), False),
        ("999999999999.999999995", None, True),
        ('"  7.25 "', Decimal("7.25000000"), False),
    ],
)
def test_clean_decimals_price(spark, text, value, overflow):
    df = spark.createDataFrame([(f'{{"p": {text}}}',)], "j string")
    sub = J.field(F.try_parse_json("j"), "$.p")
    v, o = N.parse_decimal(N.decimal_text_from_variant(sub), N.PRICE)
    row = df.select(v.alias("v"), F.coalesce(o, F.lit(False)).alias("o")).first()
    assert row["v"] == value and row["o"] == overflow


def test_clean_decimals_absent_field(spark):
    df = spark.createDataFrame([('{"q": 1}',)], "j string")
    v, o = N.parse_decimal(N.decimal_text_from_variant(J.field(F.try_parse_json("j"), "$.p")), N.PRICE)
    row = df.select(v.alias("v"), F.coalesce(o, F.lit(False)).alias("o")).first()
    assert row["v"] is None and row["o"] is False


def test_change_scale_and_rounding(spark):
    df = spark.createDataFrame([("2.50005",), ("-2.50005",), ("1234567.1",)], "t string")
    v, o = N.parse_decimal(N.decimal_text_from_string(F.col("t")), N.CHANGE)
    got = [(r["v"], r["o"]) for r in df.select(v.alias("v"), o.alias("o")).collect()]
    assert got == [(Decimal("2.5001"), False), (Decimal("-2.5001"), False), (None, True)]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ('"2023-01-01T05:30:00+05:30"', utc(2023, 1, 1)),
        ('"2023-01-01T00:00:00Z"', utc(2023, 1, 1)),
        ('"2023-01-01T00:00:00"', utc(2023, 1, 1)),
        ('"2023-01-01 00:00"', utc(2023, 1, 1)),
        ('"2023-01-01"', utc(2023, 1, 1)),
        ('"2023-01-01T00:00:00.5Z"', utc(2023, 1, 1, 0, 0, 0, 500000)),
        ('"2023-01-01T00:00:00.123456-03:00"', utc(2023, 1, 1, 3, 0, 0, 123456)),
        ('"20230101T010203"', utc(2023, 1, 1, 1, 2, 3)),
        ("1234567890", utc(2009, 2, 13, 23, 31, 30)),
        ("1234567890.25", utc(2009, 2, 13, 23, 31, 30, 250000)),
        ('"1234567890"', None),
        ("1700000000000", None),
        ('"2023"', None),
        ('"2023-W01-1"', None),
        ('" 2023-01-01"', None),
        ('"2023-02-30"', None),
        ('"2023-01-01T24:00:00"', None),
        ("true", None),
        ("{}", None),
        ("null", None),
        ('"junk"', None),
    ],
)
def test_parse_event_time(spark, raw, expected):
    df = spark.createDataFrame([(f'{{"t": {raw}}}',)], "j string")
    got = df.select(times.parse_event_time(J.field(F.try_parse_json("j"), "$.t")).alias("t")).first()["t"]
    assert (as_utc(got) if got else None) == expected


def test_event_time_ignores_session_zone(spark):
    df = spark.createDataFrame([('{"t": "2023-01-01T00:00:00"}',)], "j string")
    expr = F.unix_micros(times.parse_event_time(J.field(F.try_parse_json("j"), "$.t")))
    before = df.select(expr).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        during = df.select(expr).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == during == 1672531200 * 1_000_000


def test_iso_text(spark):
    df = spark.createDataFrame(
        [(utc(2024, 1, 2, 3, 4, 5),), (utc(2024, 1, 2, 3, 4, 5, 120),), (None,)], "t timestamp"
    )
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(times.iso_text(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2024-01-02T03:04:05", "2024-01-02T03:04:05.000120", None]


def test_scalar_text_keeps_written_digits(spark):
    body = '{"quotes": {"USD": {"price": 45000.123456789, "market_cap": "12", "v": true, "o": {}, "n": null}}}'
    df = spark.createDataFrame([(body,)], "j string").select(F.try_parse_json("j").alias("v"))
    row = df.select(
        *[J.scalar_text(F.col("v"), f"$.quotes.USD.{k}").alias(k) for k in ("price", "market_cap", "v", "o", "n", "zz")],
        J.scalar_text(F.col("v"), "$.quotes.EUR.price").alias("eur"),
    ).first()
    assert row.asDict() == {
        "price": "45000.123456789", "market_cap": "12", "v": "true", "o": None, "n": None, "zz": None, "eur": None,
    }


def test_scalar_text_keeps_the_written_spelling_of_numbers(spark):
    body = (
        '{"price": 7, "quotes": {"USD": {"price": -1.0, "market_cap": 1e-7, "volume_24h": 2.50E+3,'
        ' "percent_change_24h": 12345678901234567890.123456789012345678}}}'
    )
    df = spark.createDataFrame([(body,)], "j string").select("j", F.try_parse_json("j").alias("v"))
    keys = ("price", "market_cap", "volume_24h", "percent_change_24h")
    row = df.select(*[J.scalar_text(F.col("v"), f"$.quotes.USD.{k}", F.col("j")).alias(k) for k in keys]).first()
    assert row.asDict() == {
        "price": "-1.0", "market_cap": "1e-7", "volume_24h": "2.50E+3",
        "percent_change_24h": "12345678901234567890.123456789012345678",
    }


def test_object_text_keeps_nulls_and_order(spark):
    import json

    df = spark.createDataFrame([(["b", "a", "c"], ["1", None, 'x"y'])], "k array<string>, v array<string>")
    text = df.select(J.object_text(F.col("k"), F.col("v"))).first()[0]
    assert list(json.loads(text).items()) == [("b", "1"), ("a", None), ("c", 'x"y')]


@pytest.mark.parametrize(
    "state, keys, page",
    [
        ('{"last_page": 5, "b": 1}', ["b", "last_page"], 5),
        ("{}", [], None),
        ("", None, None),
        ("   ", None, None),
        ('{"last_page": ', None, None),
        ("[1, 2]", None, None),
        ('{"last_page": "5"}', ["last_page"], None),
        ('{"last_page": 5.5}', ["last_page"], None),
        (None, None, None),
    ],
)
def test_decode_state(spark, state, keys, page):
    df = spark.createDataFrame([(state,)], "s string")
    row = df.select(J.state_keys(F.col("s")).alias("k"), J.state_integer(F.col("s"), "last_page").alias("p")).first()
    assert row["k"] == keys and row["p"] == page


def test_render_measures_hides_zero(spark):
    df = spark.createDataFrame([(Decimal("0"), Decimal("0"))], "p decimal(20,8), c decimal(20,2)")
    row = df.select(N.render_price(F.col("p")).alias("p"), N.render_optional(F.col("c")).alias("c")).first()
    assert row["p"] == 0.0 and row["c"] is None


def test_search_text_escapes_are_read_in_pairs(spark):
    from marketflow.operators.quotes import filter_symbol

    coins = spark.createDataFrame([("A\\AB",), ("AAB",), ("A%B",), ("A\\",)], "symbol string")
    found = lambda s: sorted(r.symbol for r in filter_symbol(coins, s).collect())
    assert found("\\\\a") == ["A\\AB"]
    assert found("\\a\\a") == ["AAB"]
    assert found("a\\%") == ["A%B"]
    assert found("a\\") == ["A\\", "A\\AB"]


def test_written_numbers_come_from_their_own_object(spark):
    # Made-up ticker with equal prices in two currencies.
    text = '{"quotes": {"EUR": {"price": 1.50}, "USD": {"cap": 2, "price": 1.5000}}, "price": 1.5}'
    row = spark.createDataFrame([(text,)], "t string").select(
        *[J.scalar_text(F.try_parse_json("t"), p, F.col("t")).alias(n) for n, p in (("usd", "$.quotes.USD.price"), ("eur", "$.quotes.EUR.price"))]
    ).first()
    assert (row.usd, row.eur) == ("1.5000", "1.50")
