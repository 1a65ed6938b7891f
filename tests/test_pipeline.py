"""End-to-end ingest runs over small landed tables written by the tests."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import as_utc, utc
from landed import empty_store, page, quote, write
from marketflow.operators import integrity as I
from marketflow.plans import feeds as FD
from marketflow.plans import ingest as IG
from marketflow.sources.tables import Landing, Warehouse

MARK = utc(2025, 3, 5, 10)
BATCH = utc(2025, 4, 1)


def checkpoint_row(source, mark, version=1, run_id=None):
    return (version * 1000 + len(source), source, version, None, None, mark, run_id, None, utc(2025, 3, 5, 10, 5))


def gecko_landing(spark, folder):
    items = [
        quote("btc", "Bitcoin", 1.0, "2025-03-05T09:59:00Z"),
        quote("btc", "Bitcoin", 2.0, "2025-03-05T10:00:00Z"),
        quote("btc", "Bitcoin", 3.0, "2025-03-05T10:01:00Z"),
        quote("eth", "Ether", 4.0, None),
        quote("sol", "Solana", "n/a", "2025-03-05T12:00:00Z"),
        quote("ada", "Cardano A", 5.0, "2025-03-05T10:30:00Z"),
        quote("ada", "Cardano B", 6.0, "2025-03-05T10:30:00Z"),
        quote(None, "Nameless", 7.0, "2025-03-05T11:00:00Z"),
    ]
    write(spark, folder, "gecko_pages", [page(1, 1, utc(2025, 3, 5, 12, 1), items), page(1, 2, utc(2025, 3, 5, 12, 1), [])])
    for name in ("paprika_catalog", "paprika_tickers", "csv_drops"):
        write(spark, folder, name, [])


def store(spark, folder, checkpoints=()):
    for name in ("coins", "market_data", "prices", "etl_runs"):
        write(spark, folder, name, [])
    write(spark, folder, "etl_checkpoints", list(checkpoints))
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), seed=folder)


def facts(wh, table="market_data"):
    return {(r.coin_id, as_utc(r.timestamp), r.source): r for r in wh.facts(table).collect()}


def test_one_run_applies_mark_first_arrival_and_last_name(spark, folder):
    gecko_landing(spark, folder)
    wh = store(spark, folder, [checkpoint_row("coingecko", MARK)])
    r = IG.ingest_source(wh, Landing(spark, folder), FD.COINGECKO, BATCH)
    assert (r.status, r.ingested, r.normalized) == ("SUCCESS", 6, 4)
    assert as_utc(r.new_mark) == utc(2025, 3, 5, 10, 30)
    got = facts(wh)
    assert sorted((as_utc(k[1]), v.price_usd) for k, v in got.items()) == [
        (utc(2025, 3, 5, 10, 1), Decimal("3.00000000")),
        (utc(2025, 3, 5, 10, 30), Decimal("5.00000000")),
        (BATCH, Decimal("4.00000000")),
    ]
    names = {r.symbol: r.name for r in wh.coins().collect()}
    assert names == {"BTC": "Bitcoin", "ETH": "Ether", "SOL": "Solana", "ADA": "Cardano B"}
    assert wh.table("raw_records").count() == 6
    state = wh.table("etl_checkpoints").where("version = 2").first()
    assert state.last_run_id == r.run_id and as_utc(state.last_successful_timestamp) == utc(2025, 3, 5, 10, 30)
    run = wh.etl_runs().where(F.col("run_id") == r.run_id).first()
    assert (run.status, run.records_ingested, run.records_normalized) == ("SUCCESS", 6, 4)


def test_replay_and_rewind_do_not_duplicate_timestamped_facts(spark, folder):
    gecko_landing(spark, folder)
    wh = store(spark, folder)
    first = IG.ingest_source(wh, Landing(spark, folder), FD.COINGECKO, BATCH)
    # The nameless record at 11:00 is rejected, so it cannot move the mark.
    assert first.normalized == 6 and as_utc(first.new_mark) == utc(2025, 3, 5, 10, 30)
    second = IG.ingest_source(wh, Landing(spark, folder), FD.COINGECKO, utc(2025, 4, 2))
    # After 10:30 only the untimed, the priceless and the rejected record pass.
    assert (second.ingested, second.normalized) == (3, 1)
    replay = IG.rewind_and_replay(wh, Landing(spark, folder), FD.COINGECKO, MARK, utc(2025, 4, 3))
    assert replay.status == "SUCCESS"
    got = facts(wh)
    stamped = sorted(as_utc(k[1]) for k in got if k[1].year == 2025 and k[1].month == 4)
    assert stamped == [BATCH, utc(2025, 4, 2), utc(2025, 4, 3)]
    assert I.duplicate_keys(wh.facts("market_data")).count() == 0
    assert len(got) == 5 + 3 - 1


def test_csv_files_are_gated_by_modification_time(spark, folder):
    # A made-up landed file with a repeated symbol, then the same file touched later.
    text = "symbol,name,price_usd\nBTC,Bitcoin,1\nBTC,Bitcoin,2\n"
    write(spark, folder, "csv_drops", [(1, "q.csv", utc(2025, 3, 1), text)])
    for name in ("gecko_pages", "paprika_catalog", "paprika_tickers"):
        write(spark, folder, name, [])
    wh = store(spark, folder)
    r1 = IG.ingest_source(wh, Landing(spark, folder), FD.CSV_FEED, BATCH)
    assert (r1.ingested, r1.normalized) == (2, 2) and as_utc(r1.new_mark) == BATCH
    r2 = IG.ingest_source(wh, Landing(spark, folder), FD.CSV_FEED, utc(2025, 4, 2))
    assert (r2.ingested, r2.normalized, r2.new_mark) == (0, 0, r1.new_mark)
    assert wh.table("etl_checkpoints").count() == 1
    touched = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(spark, touched, "csv_drops", [(1, "q.csv", utc(2025, 3, 1), text), (2, "q.csv", utc(2025, 4, 5), text)])
    r3 = IG.ingest_source(wh, Landing(spark, touched), FD.CSV_FEED, utc(2025, 4, 6))
    assert (r3.ingested, r3.normalized) == (2, 2)
    assert wh.facts("market_data").count() == 4


def test_cycle_reports_a_failing_source_and_runs_the_rest(spark, folder):
    gecko_landing(spark, folder)
    wh = store(spark, folder)

    def broken(tables, mark, batch_ts):
        raise ValueError("feed unavailable")

    feeds = (FD.Feed("coinpaprika", FD.RECORD_GATE, broken), FD.COINGECKO)
    results = IG.ingest_all(wh, Landing(spark, folder), BATCH, feeds)
    assert [(r.source, r.status, r.ingested) for r in results] == [
        ("coinpaprika", "FAILED", 0), ("coingecko", "SUCCESS", 8)
    ]
    assert "feed unavailable" in results[0].error
    failed = wh.etl_runs().where(F.col("source_name") == "coinpaprika").first()
    assert (failed.status, failed.records_ingested, failed.error_message[:10]) == ("FAILED", 0, "ValueError")
    assert wh.table("etl_checkpoints").where(F.col("source_name") == "coinpaprika").count() == 0


STEPS = ["run_start", "raw_records", "coins", "market_data", "prices", "run_finish", "etl_checkpoints"]


@pytest.mark.parametrize("stop_at", STEPS)
def test_a_stop_after_any_write_then_a_redo_loses_and_duplicates_nothing(spark, folder, stop_at):
    gecko_landing(spark, folder)
    clean = store(spark, folder)
    IG.ingest_source(clean, Landing(spark, folder), FD.COINGECKO, BATCH)
    expected = facts(clean)

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), seed=folder)

    def hook(step):
        if step == stop_at:
            raise IG.Crash(step)

    with pytest.raises(IG.Crash):
        IG.ingest_source(wh, Landing(spark, folder), FD.COINGECKO, BATCH, hook=hook)
    again = IG.ingest_source(wh, Landing(spark, folder), FD.COINGECKO, BATCH)
    assert again.status == "SUCCESS"
    assert set(facts(wh)) == set(expected)
    assert I.duplicate_keys(wh.facts("market_data")).count() == 0
    assert I.reconcile_fact_tables(wh.facts("market_data"), wh.facts("prices")).count() == 0
    marks = wh.table("etl_checkpoints").select("last_successful_timestamp").distinct().collect()
    assert [as_utc(m[0]) for m in marks] == [utc(2025, 3, 5, 10, 30)]
