"""Facts rebuilt from the raw log and the fields of each feed, against plain restatements of their rules."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from datetime import timedelta

import brute_force as B
import pytest
from conftest import as_utc, utc

from marketflow import schemas
from marketflow.operators.feed_schemas import feed_schemas
from marketflow.plans import jobs
from landed import page, quote


def quotes_in_order(rows):
    """(row, quote) of every record that a rebuild takes, in order of arrival."""
    seen = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["ingested_at"], r["raw_id"])):
        record, ok = B.loads(r["raw_data"])
        at = B.utc(r["ingested_at"])
        if not ok or not isinstance(record, dict):
            continue
        if r["source"] == "csv":
            get = record.get
            measures = [(get("price_usd"), get("price_usd") is not None), (get("market_cap"), get("market_cap") is not None), (None, False), (None, False)]
            q = B.normalize(get("symbol"), get("name"), measures, None, at)
            if q.reject_reason is None and q.price is not None:
                q.timestamp = at + timedelta(microseconds=seen[r["run_id"], q.symbol])
                seen[r["run_id"], q.symbol] += 1
        elif r["source"] in ("coingecko", "coinpaprika"):
            usd, names = record, [k for k, _, _ in B.MARKET_MEASURES]
            if r["source"] == "coinpaprika":
                usd = record.get("quotes")
                usd = usd.get("USD") if isinstance(usd, dict) else None
                usd, names = usd if isinstance(usd, dict) else {}, B.TICKER_MEASURES
            q = B.normalize(record.get("symbol"), record.get("name"), [(usd.get(k), k in usd) for k in names], B.event_time(record.get("last_updated")), at)
        else:
            continue
        if q.reject_reason is None:
            yield r, q


def test_fields_of_each_feed(spark):
    # Made-up records, some of them no JSON objects.
    texts = ['{"a": 1, "b": {"c": "x", "d": {"e": [1, {"f": 2}]}}}', '{"a": "1.5", "A": true, "b": null}', '{"a": 2, "a": 3}', "[1]", "{", None, "", '{"a": NaN}', "{}", '{"b.c": "x"}']
    rows = [(k, 1, "s" if k < 8 else "t", 1, 0, k, 0, None, text, utc(2025, 3, 4, k)) for k, text in enumerate(texts)]
    got = {tuple(r)[:4]: (r.share, as_utc(r.first_seen).hour, as_utc(r.last_seen).hour) for r in feed_schemas(spark.createDataFrame(rows, schemas.RAW_RECORDS).repartition(3)).collect()}
    assert got == {
        ("s", "a", "number", 2): (2 / 8, 0, 2), ("s", "a", "string", 1): (1 / 8, 1, 1), ("s", "A", "boolean", 1): (1 / 8, 1, 1),
        ("s", "b", "object", 1): (1 / 8, 0, 0), ("s", "b", "null", 1): (1 / 8, 1, 1), ("s", "b.c", "string", 1): (1 / 8, 0, 0),
        ("s", "b.d", "object", 1): (1 / 8, 0, 0), ("s", "b.d.e", "array", 1): (1 / 8, 0, 0), ("s", "", "unreadable", 5): (5 / 8, 3, 7),
        ("t", "b.c", "string", 1): (1 / 2, 9, 9),
    }


def test_every_raw_record_counts_in_feed_schemas(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = jobs.stored(spark, folder, "raw_records").collect()
    with_id = sum(r.source == "coingecko" and isinstance(json.loads(r.raw_data).get("id"), str) for r in rows)
    got = jobs.feed_schemas(spark, folder).where("source = 'coingecko' and path = 'id' and type = 'string'").collect()
    assert [r.records for r in got] == [with_id]
