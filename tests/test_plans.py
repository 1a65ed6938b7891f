"""Plan checks: the physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import os
import re
from datetime import datetime, timezone

import pytest

from marketflow.plans import feeds as FD
from marketflow.plans import ingest as IG
from marketflow.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInArrow")
# Only these jobs read CSV files, whose RFC 4180 records are split by one Python step. (The
# jobs in PRUNES_FACTS do so too, but parse their batch once, before the plan that they return.)
READS_CSV = {
    "encode_json", "audit_columns", "resolve_coin_ids",
    "first_quote_per_key", "last_name_per_coin", "ingest_counts", "normalize_csv", "union_sources",
    "require_identity", "require_price", "scan_csv", "csv_row_ids",
}
PRUNES_FACTS = ["anti_join_existing", "resolve_stored_facts"]
READ_ONLY = [
    "canonical_symbols", "clean_decimals", "parse_event_times", "fill_timestamps", "align_time_zones",
    "extract_json_fields", "encode_json", "decode_checkpoint_data", "audit_columns", "render_measures",
    "format_timestamps", "resolve_coin_ids", "anti_join_existing", "resolve_stored_facts", "first_quote_per_key",
    "last_name_per_coin", "filter_new_records", "lookup_checkpoints", "ingest_counts", "normalize_markets",
    "normalize_tickers", "normalize_csv", "union_sources", "require_identity", "require_price",
    "check_constraints", "quote_page", "count_quotes", "page_summary", "join_quotes_coins", "filter_symbol",
    "filter_source", "filter_time_range", "project_quotes", "duplicate_keys", "reconcile_fact_tables",
    "list_checkpoints", "run_stats", "last_run", "recent_runs", "latest_failure", "count_open_runs",
    "filter_runs", "project_runs", "latest_run_per_source", "ingest_health", "scan_market_pages",
    "scan_coin_catalog", "scan_tickers", "scan_csv", "scan_modified_files", "scan_table", "catalog_head",
    "top_market_pages", "join_catalog_tickers", "csv_row_ids", "raw_quote_search", "run_report",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", READ_ONLY)
def test_python_runs_only_to_split_csv_records(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert ("MapInPandas" in plan) == (name in READS_CSV), name


@pytest.mark.parametrize("name", PRUNES_FACTS)
def test_merges_read_only_stored_facts_near_the_batch(spark, folder, name):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().explainString(mode)
    assert re.search(r"PushedFilters: .*In\(source.*GreaterThanOrEqual\(timestamp", plan)


def test_quote_page_pushes_filters_and_takes_top_k(spark, folder):
    df = jobs.quote_page(spark, folder, page=2, page_size=20, symbol="au", source="CoinGecko",
                         start_date="2025-03-10T00:00:00Z", end_date="2025-03-20T00:00:00Z")
    plan = plan_of(df)
    formatted = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "TakeOrderedAndProject(limit=40" in plan
    assert "EqualTo(source,coingecko)" in formatted
    assert "GreaterThanOrEqual(timestamp" in formatted and "LessThanOrEqual(timestamp" in formatted
    # Only the columns the page shows are read from the fact table.
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "market_data" in line)
    assert "ReadSchema: struct<quote_id:bigint,coin_id:string" in scan


@pytest.mark.parametrize("name", ["first_quote_per_key", "last_name_per_coin", "duplicate_keys", "lookup_checkpoints"])
def test_per_key_choices_combine_before_the_shuffle(spark, folder, name):
    """A key holding a third of the rows must not reach one task whole: partial aggregates, no key window."""
    plan = plan_of(getattr(jobs, name)(spark, folder))
    assert "partial_" in plan
    assert not re.search(r"windowspecdefinition\((coin_id|source)#", plan)


def test_anti_join_reads_only_the_batch_days(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    wh = jobs.warehouse(spark, folder, "plan-check")
    batch_ts = datetime(2025, 4, 1, tzinfo=timezone.utc)
    result = IG.ingest_source(wh, jobs.landing(spark, folder), FD.FEEDS["coingecko"], batch_ts)
    assert result.status == "SUCCESS"
    written = IG.appended_facts(wh, result.run_id).select("timestamp").distinct().collect()
    days = {r.timestamp.astimezone(timezone.utc).date().isoformat() for r in written}
    assert len(days) > 1
    first = min(r.timestamp for r in written).astimezone(timezone.utc)
    span = (["coingecko"], first, first)
    filters = re.findall(r"PartitionFilters: \[(.*)", wh.facts("market_data", span)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    assert any("source#" in f and re.search(r"day#\d+ >= ", f) and re.search(r"day#\d+ <= ", f) for f in filters), filters


def test_market_pages_past_the_fetch_limit_are_dropped_in_the_scan(spark, folder):
    df = jobs.top_market_pages(spark, folder, 3)
    formatted = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "LessThanOrEqual(page,3)" in formatted


def test_late_records_parse_the_landed_bodies_once(spark, folder):
    plan = plan_of(jobs.stream_late_data(spark, folder))
    # The result reads only the narrow parsed copy, never the landed tables again.
    assert "body" not in plan and "entry" not in plan
    assert plan.count("FileScan parquet") == 2


def test_ticker_positions_are_numbered_per_range_slice(spark, folder):
    from marketflow.plans.jobs import TICKER_ARCHIVE

    built = TICKER_ARCHIVE.records(jobs.landing(spark, folder), None, datetime(2025, 4, 1, tzinfo=timezone.utc))
    plan = plan_of(built.records)
    assert "rangepartitioning(poll" in plan
    assert re.search(r"Window \[row_number\(\).*\[poll#\d+L, page#\d+\]", plan)
