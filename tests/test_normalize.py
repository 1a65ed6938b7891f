"""Normalization of each feed into the common quote, and the reject rules."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import as_utc, utc
from marketflow import schemas
from marketflow.operators import normalize as NZ
from marketflow.sources import catalog as C
from marketflow.sources import csv_files as CSV

BATCH = utc(2024, 2, 1)


def json_rows(spark, records):
    df = spark.createDataFrame([(i, json.dumps(r) if not isinstance(r, str) else r) for i, r in enumerate(records)],
                               "pos int, j string")
    return df.select("pos", F.parse_json("j").alias("item"))


def test_one_coin_from_three_feeds(spark):
    ticker = {"id": "qrz-quartz", "name": "Quartz", "symbol": "QRZ", "last_updated": 1700000000,
              "quotes": {"USD": {"price": 3.75, "market_cap": 61200300, "volume_24h": 740019,
                                 "percent_change_24h": -0.8}}}
    flat = {"id": "quartz", "symbol": "qrz", "name": "Quartz", "current_price": 3.75,
            "market_cap": 61200300, "total_volume": 740019, "price_change_percentage_24h": -0.8,
            "last_updated": "2024-07-09T06:05:00.000Z"}
    t = NZ.normalize_json(json_rows(spark, [ticker]), "item", NZ.TICKER_FIELDS, BATCH).first()
    g = NZ.normalize_json(json_rows(spark, [flat]), "item", NZ.MARKET_FIELDS, BATCH).first()
    for row, ts in ((t, utc(2023, 11, 14, 22, 13, 20)), (g, utc(2024, 7, 9, 6, 5))):
        assert (row.symbol, row.name, row.price_usd) == ("QRZ", "Quartz", Decimal("3.75000000"))
        assert (row.market_cap_usd, row.volume_24h_usd, row.price_change_24h) == (
            Decimal("61200300.00"), Decimal("740019.00"), Decimal("-0.8000"))
        assert as_utc(row.timestamp) == ts and row.reject_reason is None
    drops = spark.createDataFrame(
        [(1, "s.csv", utc(2024, 1, 1), "symbol,name,price_usd,market_cap\nQRZ,Quartz,3.70,61000000\n")],
        schemas.CSV_DROPS,
    )
    rows = CSV.csv_tokens(drops).select("file_id", "row", "modified_at", *[CSV.column(c).alias(c) for c in CSV.CSV_COLUMNS])
    c = NZ.normalize_text(rows, BATCH).first()
    assert (c.symbol, c.price_usd, c.market_cap_usd, c.volume_24h_usd, c.event_ts) == (
        "QRZ", Decimal("3.70000000"), Decimal("61000000.00"), None, None)
    assert as_utc(c.timestamp) == BATCH


def test_identity_rules(spark):
    base = {"name": "Coin", "current_price": 1, "last_updated": None}
    records = [
        {**base, "symbol": " btc\t"},
        {**base, "symbol": " "},
        {**base, "symbol": ""},
        {**base, "symbol": None},
        {**base, "symbol": 7},
        {"name": "Coin"},
        {"symbol": "x", "name": ""},
        {"symbol": "x" * 21, "name": "n"},
        {"symbol": "ok", "name": "n", "current_price": 1e12},
    ]
    got = NZ.normalize_json(json_rows(spark, records), "item", NZ.MARKET_FIELDS, BATCH).orderBy("pos").collect()
    assert [(r.symbol, r.identity_reason, r.reject_reason) for r in got] == [
        ("BTC", None, None), ("", None, None), ("", "empty", "identity"), (None, "missing", "identity"),
        (None, "not_text", "identity"), (None, "missing", "identity"), ("X", "empty", "identity"),
        ("X" * 21, None, "length"), ("OK", None, "overflow"),
    ]


def test_missing_quotes_keeps_coin_without_fact(spark):
    records = [{"symbol": "a", "name": "A", "quotes": None}, {"symbol": "b", "name": "B", "quotes": {"EUR": {}}},
               {"symbol": "c", "name": "C", "quotes": {"USD": {"price": "n/a"}}}]
    got = NZ.normalize_json(json_rows(spark, records), "item", NZ.TICKER_FIELDS, BATCH).collect()
    assert all(r.reject_reason is None and r.price_usd is None for r in got)


def test_csv_stamps_repeated_symbols_one_microsecond_apart(spark):
    # Made-up files: one symbol three times across a re-delivered file, plus a priceless row.
    f1 = "symbol,name,price_usd\nBTC,Bitcoin,1\nbtc,Bitcoin,2\nETH,Ether,n/a\n"
    drops = spark.createDataFrame([(1, "q.csv", utc(2024, 1, 1), f1), (2, "q.csv", utc(2024, 1, 2), f1)],
                                  schemas.CSV_DROPS)
    rows = CSV.csv_tokens(drops).select("file_id", "row", "modified_at", *[CSV.column(c).alias(c) for c in CSV.CSV_COLUMNS])
    got = NZ.normalize_text(rows.repartition(3), BATCH).orderBy("file_id", "row").collect()
    micros = [int((as_utc(r.timestamp) - BATCH).total_seconds() * 1_000_000) for r in got]
    assert [(r.file_id, r.row, r.symbol) for r in got][:3] == [(1, 0, "BTC"), (1, 1, "BTC"), (1, 2, "ETH")]
    assert micros == [0, 1, 0, 2, 3, 0]


def test_tickers_keep_their_landed_keys_beside_the_quote(spark):
    tickers = spark.createDataFrame(
        [(1, 9, "a", utc(2024, 1, 1), json.dumps({"symbol": "a", "name": "A", "quotes": {"USD": {"price": "2"}}}))],
        schemas.PAPRIKA_TICKERS,
    )
    row = NZ.normalize_tickers(C.ticker_bodies(tickers), BATCH).first()
    assert (row.response_id, row.poll, row.coin_ref, row.price_usd) == (1, 9, "a", Decimal("2.00000000"))
