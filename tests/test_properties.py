"""Properties of the quote query and the run sweep that hold whatever the data."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from marketflow.operators import quotes as Q
from marketflow.operators import runs as R
from marketflow.plans import jobs

@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_pages_tile_the_filtered_result(spark, folder):
    size = 7
    base = jobs._base(spark, folder, source="coingecko")
    order = [F.col("timestamp").desc(), "source", "symbol", "quote_id"]
    whole = [r.quote_id for r in base.orderBy(*order).select("quote_id").collect()]
    summary = jobs.page_summary(spark, folder, page=1, page_size=size, source="coingecko").first()
    assert summary.total_count == len(whole)
    assert summary.total_pages == math.ceil(len(whole) / size)
    tiled = []
    for page in range(1, summary.total_pages + 2):
        rows = jobs.quote_page(spark, folder, page=page, page_size=size, source="coingecko").collect()
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        tiled += [r.id for r in rows]
    assert tiled == whole
    past = jobs.page_summary(spark, folder, page=summary.total_pages + 1, page_size=size, source="coingecko").first()
    assert past.has_previous and not past.has_next


@pytest.mark.parametrize("page,size", [(0, 10), (1, 0), (1, 101), (1.5, 10)])
def test_bad_page_arguments_are_refused(spark, folder, page, size):
    with pytest.raises(ValueError):
        Q.check_page(page, size)


def test_results_do_not_depend_on_partitioning(spark, folder):
    def snapshot():
        return {
            "union": sorted(map(tuple, jobs.union_sources(spark, folder).collect()), key=str),
            "first": sorted(map(tuple, jobs.first_quote_per_key(spark, folder).collect()), key=str),
            "names": sorted(map(tuple, jobs.last_name_per_coin(spark, folder).collect()), key=str),
            "dups": sorted(map(tuple, jobs.duplicate_keys(spark, folder).collect()), key=str),
        }

    before = snapshot()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert snapshot() == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_a_second_restart_sweep_changes_nothing(spark, folder):
    runs = jobs.stored(spark, folder, "etl_runs")
    now = jobs.DEFAULT_BATCH_TS
    once = R.fail_interrupted_runs(runs, now)
    twice = R.fail_interrupted_runs(once, now)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert R.count_open_runs(once).first()[0] == 0
