"""Quarantine of stored rows that break constraints, the restart sweep and the audit of raw records."""

import pytest
from conftest import utc

from marketflow import schemas
from marketflow.operators import integrity as I
from marketflow.operators import runs as R
from marketflow.plans import jobs
from marketflow.sources.tables import Warehouse


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_clean_tables_break_nothing(spark, data_dir, tmp_path, tables):
    given = {n: jobs.stored(spark, f"{data_dir}/{tables}", n) for n in ("coins", "market_data", "prices")}
    taken = I.quarantine(given, f"{tmp_path}/first").collect()
    assert taken and all(r.row_data for r in taken)
    clean = {n: spark.read.schema(df.schema).parquet(f"{tmp_path}/first/clean/{n}") for n, df in given.items()}
    assert sum(df.count() for df in clean.values()) + len(taken) == sum(df.count() for df in given.values())
    assert I.quarantine(clean, f"{tmp_path}/second").count() == 0
    nothing = [spark.createDataFrame([], schemas.STORED[n]) for n in ("etl_checkpoints", "etl_runs")]
    assert I.check_constraints(*clean.values(), *nothing).count() == 0


def test_swept_runs_keep_their_stored_counts(spark, tmp_path):
    runs = spark.createDataFrame([(1, "csv", " running", utc(2025, 3, 3), None, 5, None, None, None)], schemas.ETL_RUNS)
    runs.write.parquet(f"{tmp_path}/given/etl_runs.parquet")
    store = Warehouse(spark, f"{tmp_path}/store", seed=f"{tmp_path}/given")
    store.append("run_events", R.interrupted_finish_events(store.etl_runs(), utc(2025, 3, 4)))
    row = store.etl_runs().first()
    assert (row.status, row.records_ingested, row.records_normalized, row.error_message) == ("FAILED", 5, None, R.RESTART_MESSAGE)


def test_raw_records_of_one_run_are_those_among_all(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    everything = jobs.raw_records_by_run(spark, folder)
    rows = spark.read.parquet(f"{folder}/raw_records.parquet").orderBy("ingested_at", "raw_id").collect()
    seen, before = {}, set()
    for r in rows:
        earlier = seen.setdefault((r.source, r.batch_id, r.page, r.pos, r.response_id), set())
        if earlier - {r.run_id}:
            before.add(r.raw_id)
        earlier.add(r.run_id)
    got = everything.collect()
    assert len(got) == len(rows) and {r.raw_id for r in got if r.landed_before} == before
    run = got[0].run_id
    assert sorted(map(tuple, jobs.raw_records_by_run(spark, folder, run).collect())) == sorted(tuple(r) for r in got if r.run_id == run)
