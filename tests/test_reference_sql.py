"""Jobs over the stored tables compared with their DuckDB reference SQL."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from marketflow.plans import jobs
from marketflow.plans.reference_sql import duckdb_views, reference_sql

TABLES = (
    "coins", "market_data", "prices", "etl_runs", "etl_checkpoints",
    "gecko_pages", "paprika_catalog", "paprika_tickers", "csv_drops",
)
ORDERED = {"list_checkpoints"}


def norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.astimezone(timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, Decimal):
        return ("dec", v.normalize())
    if isinstance(v, float):
        return ("f", float(f"{v:.12g}"))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    duckdb_views(con, folder, TABLES)
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    got = spark_rows(getattr(jobs, name)(spark, folder))
    want = duck_rows(folder, reference_sql()[name])
    if name in ORDERED:
        assert got == want
    else:
        assert Counter(got) == Counter(want)
