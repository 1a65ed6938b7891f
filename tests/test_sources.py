"""Scans of the landed feeds: market pages, the coin catalog, tickers and CSV files."""

from __future__ import annotations

import json
import tempfile

from conftest import utc
from landed import page, quote
from marketflow import schemas
from marketflow.sources import catalog as C
from marketflow.sources import csv_files as CSV
from marketflow.sources import market_pages as MP

T0 = utc(2025, 3, 5, 12)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, schemas.GECKO_PAGES)


def test_scan_market_pages_dirty_bodies(spark):
    q = quote("btc", "Bitcoin", 1.0, "2025-03-05T11:00:00Z", extra_field={"x": [1, 2]})
    rows = [
        page(1, 1, T0, [q, 5, "s", q]),
        page(1, 1, T0, [q, 5, "s", q]),  # re-delivered copy
        page(1, 2, T0, None),
        page(1, 3, T0, "[{\"id\": 1"),  # truncated
        page(1, 4, T0, '{"error": "rate limited"}'),
        page(1, 5, T0, "[]"),
    ]
    got = MP.scan_market_pages(pages_df(spark, rows)).orderBy("page", "pos").collect()
    assert [(r.poll, r.page, r.pos) for r in got] == [(1, 1, 0), (1, 1, 3)]
    assert json.loads(got[0].item)["extra_field"] == {"x": [1, 2]}


def test_top_market_pages_stops_at_first_empty(spark):
    q = [quote("a", "A", 1, None)]
    rows = [
        page(1, 1, T0, q), page(1, 2, T0, "[]"), page(1, 3, T0, q),
        page(2, 1, T0, q), page(2, 2, T0, "[1,"), page(2, 3, T0, q), page(2, 4, T0, q),
        page(3, 1, T0, None), page(3, 2, T0, q),
    ]
    got = MP.top_market_pages(pages_df(spark, rows), 3).orderBy("poll", "page").collect()
    assert [(r.poll, r.page, r.items) for r in got] == [(1, 1, 1), (2, 1, 1), (2, 2, None), (2, 3, 1)]


def test_catalog_and_tickers(spark):
    cat = spark.createDataFrame(
        [
            (7, 0, T0, json.dumps({"id": "btc-bitcoin", "symbol": "BTC", "name": "Bitcoin", "rank": 1, "is_active": True})),
            (7, 1, T0, '{"id": "eth-eth'),
            (7, 2, T0, json.dumps({"id": 5, "symbol": "X", "rank": "2"})),
            (7, 3, T0, json.dumps({"id": "btc-bitcoin", "symbol": "BTC", "name": "Bitcoin"})),
            (7, 100, T0, json.dumps({"id": "late-coin"})),
        ],
        schemas.PAPRIKA_CATALOG,
    )
    scanned = C.scan_coin_catalog(cat).orderBy("pos").collect()
    assert [(r.pos, r.coin_ref, r.rank, r.is_active) for r in scanned] == [
        (0, "btc-bitcoin", 1, True), (2, None, None, None), (3, "btc-bitcoin", None, None), (100, "late-coin", None, None)
    ]
    tickers = spark.createDataFrame(
        [
            (1, 7, "btc-bitcoin", T0, json.dumps({"id": "btc-bitcoin", "symbol": "BTC", "name": "Bitcoin"})),
            (2, 7, "late-coin", T0, json.dumps({"id": "late-coin", "symbol": "L", "name": "L"})),
            (3, 7, "eth", T0, "{}"),
            (4, 7, "eth", T0, None),
            (5, 8, "btc-bitcoin", T0, json.dumps({"id": "btc-bitcoin"})),
        ],
        schemas.PAPRIKA_TICKERS,
    )
    assert sorted(r.response_id for r in C.scan_tickers(tickers).collect()) == [1, 2, 5]
    pairs = C.join_catalog_tickers(cat, tickers, 100).orderBy("pos").collect()
    assert [(r.pos, r.response_id) for r in pairs] == [(0, 1), (3, 1)]


def test_scan_csv_binds_by_header_and_handles_rfc4180(spark):
    # Made-up CSV files with a BOM, CRLF, quoted fields and short and long rows.
    a = "\ufeffname,symbol,price_usd,market_cap\r\nBitcoin,BTC,\"45,000.00\",850\r\n\"Multi\nLine\",\"Q\"\"T\",1,\r\nShort,S\r\n\r\nExtra,E,2,3,4"
    b = "symbol,name,price_usd\nFLT,Flint,17.5"
    drops = spark.createDataFrame([(1, "a.csv", T0, a), (2, "b.csv", T0, b)], schemas.CSV_DROPS)
    got = CSV.scan_csv(drops).orderBy("file_id", "row").collect()
    assert [tuple(r) for r in got] == [
        (1, 0, "BTC", "Bitcoin", "45,000.00", "850"),
        (1, 1, 'Q"T', "Multi\nLine", "1", None),
        (1, 2, "S", "Short", None, None),
        (1, 3, "E", "Extra", "2", "3"),
        (2, 0, "FLT", "Flint", "17.5", None),
    ]
    ids = {(r.file_id, r.row): r.row_id for r in CSV.csv_row_ids(drops).collect()}
    assert ids[(1, 0)] == "0_BTC" and ids[(2, 0)] == "0_FLT"
    raw = {(r.file_id, r.row): json.loads(r.raw_data) for r in CSV.encode_json(drops).collect()}
    assert raw[(1, 1)] == {"name": "Multi\nLine", "symbol": 'Q"T', "price_usd": "1", "market_cap": None}
    assert list(raw[(1, 2)]) == ["name", "symbol", "price_usd", "market_cap"]


def test_csv_row_id_edge_cases(spark):
    no_symbol = "name,price_usd\nBitcoin,1"
    short = "name,price_usd,symbol\nBitcoin"
    drops = spark.createDataFrame([(1, "a", T0, no_symbol), (2, "b", T0, short)], schemas.CSV_DROPS)
    ids = {r.file_id: r.row_id for r in CSV.csv_row_ids(drops).collect()}
    assert ids == {1: "0_", 2: "0_None"}


def test_scan_modified_files_is_strict(spark):
    drops = spark.createDataFrame(
        [(1, "a", utc(2025, 3, 1), "x"), (2, "a", utc(2025, 3, 2), "x"), (3, "b", utc(2025, 3, 3), "x")],
        schemas.CSV_DROPS,
    )
    assert sorted(r.file_id for r in CSV.scan_modified_files(drops, utc(2025, 3, 2)).collect()) == [3]
    assert CSV.scan_modified_files(drops, None).count() == 3


def test_ensure_tables_creates_only_missing_tables_with_declared_schemas(spark, folder, sf001):
    from marketflow.sources.tables import Warehouse

    empty = Warehouse(spark, folder)
    made = empty.ensure_tables()
    assert made == ["coins", "market_data", "prices", "etl_checkpoints", "run_events", "raw_records"]
    for name in ("coins", "market_data", "prices", "etl_checkpoints"):
        t = empty.table(name)
        assert t.schema == schemas.STORED[name], name
        assert t.count() == 0, name
    assert empty.ensure_tables() == []

    # Over a snapshot that already holds all stored tables, nothing is created
    # and no stored row changes.
    seeded = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), seed=sf001)
    before = seeded.table("market_data").count()
    assert seeded.ensure_tables() == []
    assert seeded.table("market_data").count() == before
