"""The stream of one feed has the effects of successive incremental runs over the same batches."""

from __future__ import annotations

import json
import os

import pytest
from conftest import as_utc, utc
from landed import page, quote
from pyspark.sql import functions as F

from marketflow.functions.times import utc_from_micros
from marketflow import schemas
from marketflow.plans import feeds as FD
from marketflow.plans import ingest as IG
from marketflow.plans import jobs
from marketflow.sources.tables import Warehouse
from marketflow.streaming import ingest_stream as S
from marketflow.streaming.continuous import ContinuousIngest, batch_report


def _poll_tables(landing, source):
    """Each poll's landed tables and its run time: the latest fetch among its rows."""
    names = {"coingecko": ["gecko_pages"], "coinpaprika": ["paprika_catalog", "paprika_tickers"]}[source]
    fetched = None
    for name in names:
        t = landing.table(name).select("poll", "fetched_at")
        fetched = t if fetched is None else fetched.unionByName(t)
    polls = fetched.groupBy("poll").agg(F.unix_micros(F.max("fetched_at")).alias("us")).orderBy("poll").collect()
    for row in polls:
        tables = {n: landing.table(n).where(F.col("poll") == row["poll"]) for n in names}
        yield FD.FrameTables(tables), utc_from_micros(row["us"])


@pytest.mark.parametrize("source", ["coingecko", "coinpaprika"])
def test_stream_equals_one_run_per_poll(spark, data_dir, source):
    folder = os.path.join(data_dir, "sf0.001")
    landing = jobs.landing(spark, folder)

    streamed = jobs.warehouse(spark, folder, f"stream-{source}")
    query = S.start_stream(spark, streamed, folder, source, once=True)
    query.awaitTermination()

    batched = jobs.warehouse(spark, folder, f"batches-{source}")
    polls = list(_poll_tables(landing, source))
    for one_poll, batch_ts in polls:
        result = IG.ingest_source(batched, one_poll, FD.FEEDS[source], batch_ts)
        assert result.status == "SUCCESS", result.error

    def facts(wh):
        return sorted(map(tuple, S.stream_facts(wh).collect()), key=str)

    assert facts(streamed) == facts(batched)
    assert len(facts(streamed)) > 0
    # One successful run and one checkpoint row per poll, on top of the stored ones.
    before = jobs.stored(spark, folder, "etl_runs").select("run_id")
    new_runs = streamed.etl_runs().join(before, "run_id", "left_anti")
    assert new_runs.where(F.col("status") == "SUCCESS").count() == len(polls)
    stored_patches = jobs.stored(spark, folder, "etl_checkpoints").count()
    assert streamed.table("etl_checkpoints").count() - stored_patches == len(polls)


def test_ticker_poll_clock_is_the_latest_fetch_of_the_poll(spark, data_dir):
    landing = jobs.landing(spark, os.path.join(data_dir, "sf0.001"))
    feed = S.STREAM_FEEDS["coinpaprika"]
    poll = landing.table("paprika_catalog").agg(F.min("poll")).first()[0]
    rows = [t.select("fetched_at") for t in feed.landed(landing, poll).values()]
    expected = rows[0].unionByName(rows[1]).agg(F.unix_micros(F.max("fetched_at")), F.count("*")).first()
    one = landing.table("paprika_catalog").where(F.col("poll") == poll).limit(1)
    assert list(S._batches(one, feed, landing)) == [(poll, *expected)]


@pytest.mark.parametrize("source", ["coingecko", "coinpaprika"])
def test_polls_that_land_in_parts_are_ingested_whole(spark, data_dir, tmp_path, source):
    # One part lands before each start of the stream: pages one by one, tickers after their catalog.
    landing = jobs.landing(spark, os.path.join(data_dir, "sf0.001"))
    names = S.STREAM_FEEDS[source].tables
    poll = landing.table(names[0]).agg(F.min("poll")).first()[0]
    tables = {n: landing.table(n).where(F.col("poll") == poll) for n in names}
    parts = [(names[0], tables[names[0]].where(F.col("page") == p)) for p in (1, 2, 3)] if source == "coingecko" else list(tables.items())
    for n in names:
        tables[n].limit(0).write.parquet(f"{tmp_path}/parts/{n}.parquet")
        tables[n].write.parquet(f"{tmp_path}/whole/{n}.parquet")
    stores = {}
    for kind in ("parts", "whole"):
        stores[kind] = Warehouse(spark, f"{tmp_path}/store-{kind}")
        stores[kind].ensure_tables()
        for n, part in parts if kind == "parts" else [(None, None)]:
            if n:
                part.write.mode("append").parquet(f"{tmp_path}/{kind}/{n}.parquet")
            S.start_stream(spark, stores[kind], f"{tmp_path}/{kind}", source, once=True).awaitTermination()

    def facts(store):  # records without a time of their own carry that of their run
        stamped = store.table("etl_runs").select("started_at").distinct().withColumnRenamed("started_at", "timestamp")
        rows = S.stream_facts(store)
        timed = rows.join(stamped, "timestamp", "left_anti").select("coin_id", "timestamp", "price_usd")
        return sorted(map(tuple, timed.collect())), rows.count()

    got, want = facts(stores["parts"]), facts(stores["whole"])
    assert got == want and want[1] > 0


def test_a_record_of_year_9999_does_not_stop_its_source(spark, tmp_path):
    # Made-up quotes at both ends of the calendar.
    quote = lambda s, t: {"id": s, "symbol": s, "name": s, "current_price": 2, "last_updated": t}
    body = json.dumps([quote("old", "0001-01-01T00:00:00Z"), quote("far", "9999-12-31T00:00:00Z"), quote("now", "2025-03-03T00:00:00Z")])
    at = utc(2025, 3, 4)
    pages = FD.FrameTables({"gecko_pages": spark.createDataFrame([(1, 1, at, body)], schemas.GECKO_PAGES)})
    store = Warehouse(spark, f"{tmp_path}/store")
    store.ensure_tables()
    assert IG.ingest_source(store, pages, FD.COINGECKO, at).error is None
    again = IG.rewind_and_replay(store, pages, FD.COINGECKO, utc(1970, 1, 1), utc(2025, 3, 5))
    assert (again.error, S.stream_facts(store).count()) == (None, 3)


def _ticker(response, poll, symbol, price, at):
    # A made-up response of the ticker endpoint.
    body = {"id": f"{symbol}-coin", "symbol": symbol, "name": symbol, "quotes": {"USD": {"price": price}}, "last_updated": at}
    return (response, poll, f"{symbol}-coin", utc(2025, 3, 4, poll), json.dumps(body))


def _catalog(poll, *symbols):
    return [(poll, k, utc(2025, 3, 4, poll), json.dumps({"id": f"{s}-coin"})) for k, s in enumerate(symbols)]


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.LANDED[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_a_second_ticker_of_a_coin_that_lands_later_makes_its_own_fact(spark, tmp_path):
    store = Warehouse(spark, f"{tmp_path}/store")
    store.ensure_tables()
    _land(spark, tmp_path, "paprika_catalog", _catalog(1, "abc"))
    for response, at in ((1, "2025-03-04T01:00:00Z"), (2, "2025-03-04T01:01:00Z")):
        _land(spark, tmp_path, "paprika_tickers", [_ticker(response, 1, "abc", response, at)])
        S.start_stream(spark, store, str(tmp_path), "coinpaprika", once=True).awaitTermination()
    assert sorted(float(r.price_usd) for r in S.stream_facts(store).collect()) == [1, 2]
    assert sorted(r.response_id for r in store.table("raw_records").collect()) == [1, 2]


def test_tickers_that_land_after_all_catalogs_are_held_against_the_polls_before(spark, tmp_path):
    # The second poll's ticker for "old" is older than the first poll's newest, so it is late however the rows land.
    tickers = [_ticker(1, 1, "abc", 1, "2025-03-04T01:00:00Z"), _ticker(2, 2, "abc", 2, "2025-03-04T02:00:00Z"), _ticker(3, 2, "old", 3, "2025-03-04T00:30:00Z")]
    reports = []
    for kind in ("parts", "whole"):
        folder = tmp_path / kind
        store = Warehouse(spark, f"{folder}/store")
        store.ensure_tables()
        for name in ("gecko_pages", "csv_drops"):
            _land(spark, folder, name, [])
        _land(spark, folder, "paprika_tickers", tickers if kind == "whole" else [])
        _land(spark, folder, "paprika_catalog", _catalog(1, "abc", "old") + _catalog(2, "abc", "old"))
        assert ContinuousIngest(spark, store, str(folder), once=True).run() == {}
        if kind == "parts":
            _land(spark, folder, "paprika_tickers", tickers)
            assert ContinuousIngest(spark, store, str(folder), once=True).run() == {}
        reports.append(sorted(tuple(map(as_utc, r)) for r in batch_report(store).collect()))
    assert reports[0] == reports[1] == [
        ("coinpaprika", 1, utc(2025, 3, 4, 1), 1, 1, 1, utc(2025, 3, 4, 1)),
        ("coinpaprika", 2, utc(2025, 3, 4, 2), 1, 1, 1, utc(2025, 3, 4, 2)),
    ]


def test_feeds_go_on_while_another_fails_and_take_new_input_until_stopped(spark, tmp_path):
    store = Warehouse(spark, f"{tmp_path}/store")
    store.ensure_tables()
    for name in schemas.LANDED:
        _land(spark, tmp_path, name, [])
    _land(spark, tmp_path, "gecko_pages", [page(1, 1, utc(2025, 3, 4, 1), [quote("abc", "Abc", 1, "2025-03-04T01:00:00Z")])])
    _land(spark, tmp_path, "csv_drops", [(7, "a.csv", utc(2025, 3, 4), "symbol,name,price_usd\nABC,Abc,5\n")])
    failures = []

    def hook(step):
        if step == "prices" and not failures:  # whichever feed gets there first fails once
            failures.append(step)
            raise RuntimeError("made up: the store was away")

    service = ContinuousIngest(spark, store, str(tmp_path), interval="1 second", pause=0.1, hook=hook)
    landed = []

    def until():
        done = {(r.source, r.batch_id) for r in batch_report(store).collect()} if store.pieces("market_data").current() else set()
        if {("coingecko", 1), ("csv", 7)} <= done and not landed:
            landed.append(_land(spark, tmp_path, "gecko_pages", [page(2, 1, utc(2025, 3, 4, 2), [quote("abc", "Abc", 2, "2025-03-04T02:00:00Z")])]))
        return ("coingecko", 2) in done

    errors = service.run(until)
    assert sum(map(len, errors.values())) == 1 and "the store was away" in str(errors)
    assert not [q for q in spark.streams.active]
    assert sorted(float(r.price_usd) for r in S.stream_facts(store).collect()) == [1, 2, 5]
