"""Batches ingested in one pass leave what their runs would leave one after the other."""

from __future__ import annotations

import pytest
from conftest import as_utc, utc
from landed import page, quote, write
from pyspark.sql import functions as F

from marketflow.plans import ingest as IG
from marketflow.sources.tables import Landing, Warehouse
from marketflow.streaming import ingest_stream as S

WRITES = ("run_start", "raw_records", "coins", "market_data", "prices", "run_finish", "etl_checkpoints")
ONLY_NEW = ("updated_at", "completed_at", "patch_id")  # the clock of the writing process


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory):
    """Made-up polls and files: late and repeated quotes, renames, records without a time, equal file times."""
    folder = str(tmp_path_factory.mktemp("landed"))
    at = lambda h: utc(2025, 3, 4, h)
    iso = lambda h: f"2025-03-04T{h:02d}:00:00Z"
    write(spark, folder, "gecko_pages", [
        page(1, 1, at(1), [quote("abc", "Abc", 1, None)]),
        page(2, 1, at(2), [quote("abc", "New", 2, iso(2)), quote("old", "Old", 2, iso(1)), quote("far", "", 2, iso(9))]),
        page(2, 2, at(3), [quote("abc", "Newer", 3, iso(2)), quote("abc", "Newer", 3, "never")]),
        page(3, 1, at(2), [quote("abc", "Late", 4, iso(2)), quote("old", "Old", 4, iso(4)), quote("xyz", "Xyz", "?", iso(8))]),
        page(4, 1, at(5), [quote("old", "Older", 5, iso(3)), quote("abc", "Abc", 5, None)]),
        page(5, 1, at(6), []),
    ])
    csv = "symbol,name,price_usd,market_cap\n"
    write(spark, folder, "csv_drops", [
        (4, "a.csv", at(2), csv + "ABC,Abc,1,\nABC,Abc,2,\nX,,3,\n"), (3, "b.csv", at(3), csv + "ABC,Abcd,3,\nDEF,Def,,\n"),
        (5, "a.csv", at(3), csv + "ABC,Not read,4,\n"), (1, "c.csv", at(4), csv),
    ])
    return folder


def _store(spark, root):
    store = Warehouse(spark, str(root))
    store.ensure_tables()
    return store


def _left(store):
    """All that runs leave in a store."""
    found = {}
    for name in ("coins", "market_data", "prices", "etl_runs", "etl_checkpoints", "raw_records"):
        table = store.table(name)
        drop = [c for c in ONLY_NEW if name != "coins"] + ["raw_id"]
        found[name] = sorted((tuple(map(as_utc, r)) for r in table.drop(*drop).collect()), key=str)
    events = store.appended("run_events", S.schemas.RUN_EVENTS).where("status = 'SUCCESS'")
    found["reached"] = sorted(map(str, events.select("batch_id", F.unix_micros("reached")).distinct().collect()))
    return found


@pytest.fixture(scope="module")
def one_by_one(spark, made, tmp_path_factory):
    found = {}
    for source, table in (("coingecko", "gecko_pages"), ("csv", "csv_drops")):
        store, landing = _store(spark, tmp_path_factory.mktemp("store")), Landing(spark, made)
        S._one_by_one(store, landing, S.STREAM_FEEDS[source], landing.table(table), IG._no_hook, IG.utc_now)
        found[source] = _left(store)
    return found


@pytest.mark.parametrize("source", ["coingecko", "csv"])
def test_one_pass_over_many_batches_leaves_what_single_runs_leave(spark, made, one_by_one, tmp_path, source):
    store, writes = _store(spark, tmp_path), []
    S.start_stream(spark, store, made, source, hook=writes.append).awaitTermination()
    assert tuple(writes) == WRITES  # not seven for each poll or file
    got = _left(store)
    for name, rows in one_by_one[source].items():
        assert got[name] == rows, name
    assert got["market_data"]


@pytest.mark.parametrize("source", ["coingecko", "csv"])
def test_a_pass_stopped_after_every_write_leaves_the_same(spark, made, one_by_one, tmp_path, source):
    store, stopped = _store(spark, tmp_path), set()

    def hook(step):
        if step not in stopped:
            stopped.add(step)
            raise IG.Crash(step)

    for _ in WRITES:
        with pytest.raises(Exception, match="Crash"):
            S.start_stream(spark, store, made, source, hook=hook).awaitTermination()
    S.start_stream(spark, store, made, source, hook=hook).awaitTermination()
    assert stopped == set(WRITES)
    assert _left(store) == one_by_one[source]


def test_a_redo_goes_on_with_the_table_written_last(spark, made, one_by_one, tmp_path):
    store, writes = _store(spark, tmp_path), []

    def hook(step):
        writes.append(step)
        if writes == list(WRITES[:4]):
            raise IG.Crash(step)

    with pytest.raises(Exception, match="Crash"):
        S.start_stream(spark, store, made, "coingecko", hook=hook).awaitTermination()
    S.start_stream(spark, store, made, "coingecko", hook=hook).awaitTermination()
    assert writes[4:] == ["run_start", *WRITES[3:]]
    assert _left(store) == one_by_one["coingecko"]


def test_only_the_batch_at_fault_fails(spark, made, one_by_one, tmp_path):
    store, writes = _store(spark, tmp_path), []

    def hook(step):
        writes.append(step)
        if step == "prices" and writes.count(step) in (1, 4):  # the pass over all polls, then the third poll
            raise RuntimeError("made up: the store was away")

    with pytest.raises(Exception, match="batch 3"):
        S.start_stream(spark, store, made, "coingecko", hook=hook).awaitTermination()
    runs = store.appended("run_events", S.schemas.RUN_EVENTS).where("event = 'finish'")
    assert sorted(map(tuple, runs.select("batch_id", "status").collect())) == [(1, "SUCCESS"), (2, "SUCCESS"), (3, "FAILED")]
    S.start_stream(spark, store, made, "coingecko").awaitTermination()
    assert _left(store) == one_by_one["coingecko"]
