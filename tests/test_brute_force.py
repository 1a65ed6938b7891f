"""Jobs without reference SQL, checked on whole tables against the plain-Python restatements."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pytest

import brute_force as B
from marketflow.plans import jobs

BATCH_TS = datetime(2025, 4, 1, tzinfo=timezone.utc)


def norm(d):
    return d.normalize() if d is not None else None


def rkey(r):
    return (r.source, r.batch_id, r.page, r.pos)


def same(want: dict, got: dict):
    bad = sorted(
        ((k, want.get(k), got.get(k)) for k in set(want) | set(got) if want.get(k) != got.get(k)), key=str
    )
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, B.load(folder, BATCH_TS)


def test_scans(spark, case):
    folder, t = case
    same(
        {(a, b, c): B.plain(e) for a, b, c, e in t.items},
        {(r.poll, r.page, r.pos): B.plain(B.loads(r.item)[0]) for r in jobs.scan_market_pages(spark, folder).collect()},
    )
    same(
        {row["response_id"]: (body.get("id") if B.is_text(body.get("id")) else None) for row, body in t.tickers},
        {r.response_id: r.ticker_id for r in jobs.scan_tickers(spark, folder).collect()},
    )
    fields = ("symbol", "name", "price_usd", "market_cap")
    same(
        {(f, n): tuple(B.csv_field(h, x, c) for c in fields) for f, _, n, h, x in t.csv_rows},
        {(r.file_id, r.row): (r.symbol, r.name, r.price_usd, r.market_cap) for r in jobs.scan_csv(spark, folder).collect()},
    )
    same(
        {(f, n): B.csv_row_id(h, x, n) for f, _, n, h, x in t.csv_rows},
        {(r.file_id, r.row): r.row_id for r in jobs.csv_row_ids(spark, folder).collect()},
    )
    same(
        {(f, n): {k: (x[i] if i < len(x) else None) or None for i, k in enumerate(h)} for f, _, n, h, x in t.csv_rows},
        {(r.file_id, r.row): json.loads(r.raw_data) for r in jobs.encode_json(spark, folder).collect()},
    )


def test_value_functions(spark, case):
    folder, t = case
    want = {}
    for poll, page, pos, e in t.items:
        s, n = e.get("symbol"), e.get("name")
        if B.is_text(s) and B.is_text(n):
            want[(poll, page, pos)] = (B.strip_edges(s).upper(), B.strip_edges(n))
    same(want, {(r.poll, r.page, r.pos): (r.symbol, r.name) for r in jobs.canonical_symbols(spark, folder).collect()})

    want = {}
    for poll, page, pos, e in t.items:
        for name, scale, digits in B.MARKET_MEASURES:
            value, overflow = B.loose_decimal(e.get(name), scale, digits) if name in e else (None, False)
            want[(poll, page, pos, name)] = (norm(value), overflow)
    got = {(r.poll, r.page, r.pos, r.field): (norm(r.value), r.overflow) for r in jobs.clean_decimals(spark, folder).collect()}
    same(want, got)

    want = {("coingecko", a, b, c): B.event_time(e.get("last_updated")) for a, b, c, e in t.items}
    want.update(
        {("coinpaprika", row["poll"], 0, row["response_id"]): B.event_time(body.get("last_updated")) for row, body in t.tickers}
    )
    same(want, {rkey(r): B.utc(r.event_ts) for r in jobs.parse_event_times(spark, folder).collect()})

    def leaf(v, path):
        for k in path:
            if not isinstance(v, dict) or k not in v:
                return None
            v = v[k]
        if v is None or isinstance(v, (dict, list)):
            return None
        return ("true" if v else "false") if isinstance(v, bool) else str(v)

    same(
        {row["response_id"]: tuple(leaf(body, ("quotes", "USD", k)) for k in B.TICKER_MEASURES) for row, body in t.tickers},
        {r.response_id: (r.price, r.market_cap, r.volume_24h, r.percent_change_24h)
         for r in jobs.extract_json_fields(spark, folder).collect()},
    )


def test_normalized_quotes(spark, case):
    folder, t = case
    want = {
        k: (q.symbol, q.name, tuple(norm(m) for m in q.measures), B.utc(q.event_ts), B.utc(q.timestamp), q.reject_reason)
        for k, q in t.quotes.items()
    }
    got = {
        rkey(r): (r.symbol, r.name, tuple(norm(m) for m in (r.price_usd, r.market_cap_usd, r.volume_24h_usd, r.price_change_24h)),
                  B.utc(r.event_ts), B.utc(r.timestamp), r.reject_reason)
        for r in jobs.union_sources(spark, folder, BATCH_TS).collect()
    }
    same(want, got)
    same(
        {k: (q.identity is None, q.identity) for k, q in t.quotes.items()},
        {rkey(r): (r.accepted, r.reason) for r in jobs.require_identity(spark, folder, BATCH_TS).collect()},
    )
    same(
        {k: (B.coin_id(k[0], q.symbol), q.price is not None) for k, q in B.accepted(t).items()},
        {rkey(r): (r.coin_id, r.makes_fact) for r in jobs.require_price(spark, folder, BATCH_TS).collect()},
    )


def test_merge_rules(spark, case):
    folder, t = case
    first = B.first_quote_per_key(t)
    quotes = B.priced(t)
    same(
        {key: (k, norm(quotes[k].price)) for key, k in first.items()},
        {(r.coin_id, B.utc(r.timestamp), r.source): (rkey(r), norm(r.price_usd))
         for r in jobs.first_quote_per_key(spark, folder, BATCH_TS).collect()},
    )
    names = B.last_name_per_coin(t)
    same(names, {(r.source, r.symbol): (r.name, r.names) for r in jobs.last_name_per_coin(spark, folder, BATCH_TS).collect()})

    stored = {}
    for m in t.read("market_data"):
        stored.setdefault((m["coin_id"], B.utc(m["timestamp"]), m["source"]), []).append(m)
    fact_key = {k: (B.coin_id(k[0], q.symbol), B.utc(q.timestamp), k[0]) for k, q in quotes.items()}
    same(
        {k: fk[:2] for k, fk in fact_key.items() if fk not in stored},
        {rkey(r): (r.coin_id, B.utc(r.timestamp)) for r in jobs.anti_join_existing(spark, folder, BATCH_TS).collect()},
    )
    want = {}
    for k, fk in fact_key.items():
        if fk in stored:
            m = min(stored[fk], key=lambda m: (m["created_at"], m["quote_id"]))
            want[k] = (False, norm(m["price_usd"]), norm(m["market_cap_usd"]))
        else:
            q = quotes[first[fk]]
            want[k] = (True, norm(q.measures[0]), norm(q.measures[1]))
    got = {rkey(r): (r.is_new, norm(r.price_usd), norm(r.market_cap_usd)) for r in jobs.resolve_stored_facts(spark, folder, BATCH_TS).collect()}
    same(want, got)

    same(
        {fk: tuple(norm(m) for m in quotes[k].measures) + (BATCH_TS,) for fk, k in first.items() if fk not in stored},
        {(r.coin_id, B.utc(r.timestamp), r.source): (norm(r.price_usd), norm(r.market_cap_usd), norm(r.volume_24h_usd),
                                                      norm(r.price_change_24h), B.utc(r.created_at))
         for r in jobs.insert_market_data(spark, folder, BATCH_TS).collect()},
    )

    coins = {(c["source"], c["symbol"]): (c["coin_id"], c["name"], B.utc(c["created_at"]), B.utc(c["updated_at"]))
             for c in t.read("coins")}
    same(
        {k: (q.symbol, coins.get((k[0], q.symbol), (None,))[0]) for k, q in B.accepted(t).items()},
        {rkey(r): (r.symbol, r.coin_id) for r in jobs.resolve_coin_ids(spark, folder, BATCH_TS).collect()},
    )
    for pair, (name, _) in names.items():
        if pair not in coins:
            coins[pair] = (B.coin_id(*pair), name, BATCH_TS, BATCH_TS)
        elif coins[pair][1] != name:
            coins[pair] = (coins[pair][0], name, coins[pair][2], BATCH_TS)
    same(coins, {(r.source, r.symbol): (r.coin_id, r.name, B.utc(r.created_at), B.utc(r.updated_at))
                 for r in jobs.upsert_coins(spark, folder, BATCH_TS).collect()})


def test_incremental_rules(spark, case):
    folder, t = case
    mk = B.marks(t)
    events = {("coingecko", a, b, c): B.event_time(e.get("last_updated")) for a, b, c, e in t.items}
    events.update({("coinpaprika", row["poll"], 0, row["response_id"]): B.event_time(body.get("last_updated"))
                   for row, body in t.tickers})
    same(
        {k: (ev, mk.get(k[0]) is None or ev is None or ev > mk[k[0]]) for k, ev in events.items()},
        {rkey(r): (B.utc(r.event_ts), r.kept) for r in jobs.filter_new_records(spark, folder).collect()},
    )
    runs = B.gated_records(t)
    sources = ("coingecko", "coinpaprika", "csv")

    def valid(q):
        return q.reject_reason is None and q.price is not None

    same(
        {s: (len(runs[s]), sum(valid(q) for _, q, _, _ in runs[s])) for s in sources},
        {r.source: (r.ingested, r.normalized) for r in jobs.ingest_counts(spark, folder, BATCH_TS).collect()},
    )
    want = {}
    for s in ("coingecko", "coinpaprika"):
        times = [B.utc(q.event_ts) for _, q, _, _ in runs[s] if valid(q) and q.event_ts is not None]
        want[s] = (mk.get(s), max(times) if times else mk.get(s))
    want["csv"] = (mk.get("csv"), BATCH_TS if runs["_files"] else mk.get("csv"))
    same(want, {r.source: (B.utc(r.old_mark), B.utc(r.new_mark)) for r in jobs.high_water_marks(spark, folder, BATCH_TS).collect()})
    # A coin listed twice in a poll pairs with each of its tickers at both positions, so keys may repeat.
    landed = jobs.land_raw(spark, folder, BATCH_TS).collect()
    assert sorted(((rkey(r), r.source_id, B.utc(r.ingested_at)) for r in landed), key=str) == sorted(
        ((k, pid, BATCH_TS) for s in sources for k, _, pid, _ in runs[s]), key=str
    )


RUN_COLUMNS = ("run_id", "source_name", "status", "started_at", "completed_at", "records_ingested",
               "records_normalized", "error_message", "run_metadata")
STATE_FIELDS = ("last_ingested_id", "last_ingested_timestamp", "last_successful_timestamp", "last_run_id",
                "checkpoint_data")


def run_row(r: dict):
    return tuple(B.utc(r[c]) if c in ("started_at", "completed_at") else r[c] for c in RUN_COLUMNS)


def state_row(s: dict):
    return (s["version"], s["last_ingested_id"], B.utc(s["last_ingested_timestamp"]),
            B.utc(s["last_successful_timestamp"]), s["last_run_id"], s["checkpoint_data"], B.utc(s["updated_at"]))


def test_run_rules(spark, case):
    folder, t = case
    swept, ledger = {}, {}
    for r in t.read("etl_runs"):
        s = dict(r)
        if (s["status"] or "").strip().upper() == "RUNNING" and s["completed_at"] is None:
            s.update(status="FAILED", completed_at=BATCH_TS, error_message="Interrupted due to restart")
        swept[r["run_id"]] = run_row(s)
        if r["completed_at"] is not None:
            ok = (r["status"] or "").upper() == "SUCCESS"
            counts = (r["records_ingested"], r["records_normalized"]) if ok else (0, 0)
            e = dict(r, records_ingested=counts[0], records_normalized=counts[1], run_metadata=None)
        else:
            e = dict(r, status="RUNNING", completed_at=None, error_message=None, run_metadata=None)
        ledger[r["run_id"]] = run_row(e)
    same(swept, {r.run_id: run_row(r.asDict()) for r in jobs.fail_interrupted_runs(spark, folder, BATCH_TS).collect()})
    same(ledger, {r.run_id: run_row(r.asDict()) for r in jobs.run_ledger(spark, folder).collect()})


def test_checkpoint_patch(spark, case):
    folder, t = case
    state = {}
    for c in sorted(t.read("etl_checkpoints"), key=lambda c: c["version"]):
        s = state.setdefault(c["source_name"], {"version": 0, "updated_at": None, **dict.fromkeys(STATE_FIELDS)})
        s["version"], s["updated_at"] = max(s["version"], c["version"]), c["updated_at"]
        s.update({f: c[f] for f in STATE_FIELDS if c[f] is not None})
    patched = dict(state.get("coingecko", {"version": 0, **dict.fromkeys(STATE_FIELDS)}))
    patched.update(version=patched["version"] + 1, updated_at=BATCH_TS, last_ingested_id="page-7")
    want = {k: state_row(v) for k, v in state.items()} | {"coingecko": state_row(patched)}
    got = jobs.patch_checkpoints(spark, folder, "coingecko", last_ingested_id="page-7", now=BATCH_TS).collect()
    same(want, {r.source_name: state_row(r.asDict()) for r in got})


@pytest.mark.parametrize("source", ["coingecko", "coinpaprika", "csv"])
def test_one_ingest_run_appends_first_arrivals_of_new_keys(spark, case, source):
    folder, t = case
    stored = {(m["coin_id"], B.utc(m["timestamp"]), m["source"]) for m in t.read("market_data")}
    want = {}
    for _, q, _, _ in B.gated_records(t)[source]:
        if q.reject_reason is None and q.price is not None:
            key = (B.coin_id(source, q.symbol), B.utc(q.timestamp), source)
            if key not in stored and key not in want:
                want[key] = tuple(norm(m) for m in q.measures) + (BATCH_TS,)
    job = getattr(jobs, f"ingest_{source}")
    got = {
        (r.coin_id, B.utc(r.timestamp), r.source): (norm(r.price_usd), norm(r.market_cap_usd), norm(r.volume_24h_usd),
                                                  norm(r.price_change_24h), B.utc(r.created_at))
        for r in job(spark, folder, BATCH_TS).collect()
    }
    same(want, got)


def test_a_plugged_in_feed_appends_first_arrivals_of_every_usable_ticker(spark, case):
    folder, t = case
    mark = B.marks(t).get("ledgerfeed")
    stored = {(m["coin_id"], B.utc(m["timestamp"]), m["source"]) for m in t.read("market_data")}
    want = {}
    for row, _ in sorted(t.tickers, key=lambda rb: (rb[0]["poll"], rb[0]["response_id"])):
        q = t.quotes[("coinpaprika", row["poll"], 0, row["response_id"])]
        if q.reject_reason is not None or q.price is None:
            continue
        if mark is not None and q.event_ts is not None and B.utc(q.event_ts) <= mark:
            continue
        key = (B.coin_id("ledgerfeed", q.symbol), B.utc(q.timestamp), "ledgerfeed")
        if key not in stored and key not in want:
            want[key] = tuple(norm(m) for m in q.measures) + (BATCH_TS,)
    got = {
        (r.coin_id, B.utc(r.timestamp), r.source): (norm(r.price_usd), norm(r.market_cap_usd), norm(r.volume_24h_usd),
                                                  norm(r.price_change_24h), B.utc(r.created_at))
        for r in jobs.custom_source(spark, folder, BATCH_TS).collect()
    }
    same(want, got)


def test_late_records_are_those_at_or_before_the_mark_in_force(spark, case):
    folder, t = case
    mk = B.marks(t)
    want = []
    for source in ("coingecko", "coinpaprika"):
        by_poll = {}
        for key, q, _, rid in B.gated_records(t, use_marks=False)[source]:
            by_poll.setdefault(key[1], []).append((key, q, rid))
        mark = mk.get(source)
        for poll in sorted(by_poll):
            best = None
            for key, q, pid in by_poll[poll]:
                ev = B.utc(q.event_ts)
                if ev is not None and mark is not None and ev <= mark:
                    want.append((key, pid, ev, mark))
                elif q.reject_reason is None and q.price is not None and ev is not None:
                    best = ev if best is None else max(best, ev)
            if best is not None:
                mark = best if mark is None else max(mark, best)
    got = [(rkey(r), r.provider_id, B.utc(r.event_ts), B.utc(r.mark)) for r in jobs.stream_late_data(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_raw_quote_search_ranks_the_newest_first_arrivals(spark, case):
    folder, t = case
    quotes = {k: q for k, q in B.priced(t).items() if k[0] == "coingecko"}
    first = {}
    for k in sorted(quotes):
        q = quotes[k]
        first.setdefault((q.symbol, B.utc(q.timestamp)), k)
    names = B.last_name_per_coin(t)

    def shown(d):
        return None if d is None or d == 0 else float(d)

    for s, n in (("", 50), ("a", 7)):
        hits = [k for (symbol, _), k in first.items() if s.upper() in symbol]
        hits.sort(key=lambda k: (-B.utc(quotes[k].timestamp).timestamp(), quotes[k].symbol, k))
        want = []
        for rank, k in enumerate(hits[:n], start=1):
            q = quotes[k]
            want.append((rank, q.symbol, names[("coingecko", q.symbol)][0], float(q.price),
                         shown(q.measures[1]), shown(q.measures[2]), shown(q.measures[3]), B.utc(q.timestamp)))
        got = [tuple(r)[:-1] + (B.utc(r.timestamp),) for r in jobs.raw_quote_search(spark, folder, s, n, BATCH_TS).collect()]
        assert sorted(got) == want


def test_a_cycle_reports_each_source_run(spark, case):
    folder, t = case
    runs = B.gated_records(t)

    def valid(q):
        return q.reject_reason is None and q.price is not None

    want = {s: (len(runs[s]), sum(valid(q) for _, q, _, _ in runs[s]), None) for s in ("coingecko", "coinpaprika", "csv")}
    got = {r.source: (r.ingested, r.normalized, r.error) for r in jobs.ingest_all(spark, folder, BATCH_TS).collect()}
    same(want, got)
