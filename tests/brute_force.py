"""Plain-Python restatements of the jobs, written from their specifications.

Each function reads the Parquet tables with pyarrow and computes, one record
at a time, what a job must return.  They share no code with the library, so
agreement on whole tables is evidence that the Spark jobs are right.  They
hold every row in memory and are meant only for small test tables.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

UTC = timezone.utc
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# (field, scale, integer digits) of the market measures, in column order.
MARKET_MEASURES = (
    ("current_price", 8, 12), ("market_cap", 2, 18), ("total_volume", 2, 18),
    ("price_change_percentage_24h", 4, 6),
)
TICKER_MEASURES = ("price", "market_cap", "volume_24h", "percent_change_24h")
SHAPES = tuple((scale, digits) for _, scale, digits in MARKET_MEASURES)
PLAIN_DECIMAL = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
ISO_TIME = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?(Z|[+-]\d{2}:\d{2})?$"
)
COMPACT_TIME = re.compile(r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})$")


class Num(str):
    """A JSON number kept as its written text."""


def _reject_constant(name):
    raise ValueError(name)


def loads(text):
    """(value, ok): strict JSON with numbers kept as written; NaN and Infinity are errors."""
    if text is None:
        return None, False
    try:
        return json.loads(text, parse_float=Num, parse_int=Num, parse_constant=_reject_constant), True
    except ValueError:
        return None, False


def is_text(v) -> bool:
    return isinstance(v, str) and not isinstance(v, Num)


def plain(v):
    """A parsed value with numbers as floats, for comparing parsed JSON."""
    if isinstance(v, Num):
        return float(v)
    if isinstance(v, dict):
        return {k: plain(x) for k, x in v.items()}
    if isinstance(v, list):
        return [plain(x) for x in v]
    return v


def utc(t):
    return t.astimezone(UTC) if t is not None else None


def md5(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def strip_edges(s: str) -> str:
    def space(ch):
        return ch.isspace() or unicodedata.category(ch) == "Zs"

    a, b = 0, len(s)
    while a < b and space(s[a]):
        a += 1
    while b > a and space(s[b - 1]):
        b -= 1
    return s[a:b]


def loose_decimal(v, scale: int, digits: int):
    """(value, overflow) of a JSON number or loosely written text."""
    if isinstance(v, Num):
        text = str(v)
    elif is_text(v):
        text = strip_edges(v.replace(",", ""))
    else:
        return None, False
    if not PLAIN_DECIMAL.match(text):
        return None, False
    d = Decimal(text)
    if abs(d) >= Decimal(10) ** digits:
        return None, True
    d = d.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    if abs(d).to_integral_value(rounding=ROUND_DOWN) >= Decimal(10) ** digits:
        return None, True
    return d, False


def event_time(v):
    """A JSON number as epoch seconds, or ISO text (zone-less is UTC); else None."""
    if isinstance(v, Num):
        micros = Decimal(str(v)) * 1_000_000
        try:
            t = EPOCH + timedelta(microseconds=int(micros.to_integral_value(rounding="ROUND_FLOOR")))
        except OverflowError:
            return None
        return t if 1 <= t.year <= 9999 else None
    if not is_text(v):
        return None
    m = ISO_TIME.match(v)
    if m:
        y, mo, d, h, mi, s, frac, zone = m.groups()
        if zone and h is None:
            return None
        try:
            t = datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                         int((frac or "0").ljust(6, "0")), tzinfo=UTC)
        except ValueError:
            return None
        if zone and zone != "Z":
            sign = 1 if zone[0] == "+" else -1
            t -= sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
        return t
    m = COMPACT_TIME.match(v)
    if m:
        try:
            return datetime(*map(int, m.groups()), tzinfo=UTC)
        except ValueError:
            return None
    return None


def csv_records(text: str):
    """RFC 4180 records; an empty unquoted field is None, a quoted empty one ''."""
    if text.startswith("﻿"):
        text = text[1:]
    records, rec, buf = [], [], []
    quoted = in_quotes = False
    i, n = 0, len(text)

    def end_field():
        value = "".join(buf)
        rec.append(value if value or quoted else None)

    while i < n:
        c = text[i]
        if in_quotes:
            if c == '"' and i + 1 < n and text[i + 1] == '"':
                buf.append('"')
                i += 2
                continue
            if c == '"':
                in_quotes = False
            else:
                buf.append(c)
        elif c == '"' and not buf and not quoted:
            in_quotes = quoted = True
        elif c == ",":
            end_field()
            buf, quoted = [], False
        elif c == "\r" and i + 1 < n and text[i + 1] == "\n":
            pass
        elif c == "\n":
            end_field()
            records.append(rec)
            rec, buf, quoted = [], [], False
        else:
            buf.append(c)
        i += 1
    if buf or quoted or rec:
        end_field()
        records.append(rec)
    return records


@dataclass
class Quote:
    symbol: str | None
    name: str | None
    measures: tuple
    event_ts: datetime | None
    timestamp: datetime
    reject_reason: str | None
    identity: str | None

    @property
    def price(self):
        return self.measures[0]


def identity_reason(symbol, name):
    for v in (symbol, name):
        if v is None:
            return "missing"
        if not is_text(v):
            return "not_text"
        if v == "":
            return "empty"
    return None


def normalize(symbol, name, measures, event_ts, batch_ts) -> Quote:
    """``measures``: four (value, present) pairs in column order."""
    reason = identity_reason(symbol, name)
    sym = strip_edges(symbol).upper() if is_text(symbol) else None
    nm = strip_edges(name) if is_text(name) else None
    values, overflow = [], False
    for (v, present), (scale, digits) in zip(measures, SHAPES):
        d, o = loose_decimal(v, scale, digits) if present else (None, False)
        values.append(d)
        overflow = overflow or o
    if reason:
        reject = "identity"
    elif len(sym) > 20 or len(nm) > 200:
        reject = "length"
    elif overflow:
        reject = "overflow"
    else:
        reject = None
    return Quote(sym, nm, tuple(values), event_ts, event_ts or batch_ts, reject, reason)


@dataclass
class Tables:
    """Every landed record of a table folder, normalized by the rules above."""

    folder: str
    batch_ts: datetime
    items: list = field(default_factory=list)        # (poll, page, pos, item)
    pages: dict = field(default_factory=dict)        # (poll, page) -> landed row
    tickers: list = field(default_factory=list)      # (landed row, body)
    csv_rows: list = field(default_factory=list)     # (file_id, modified_at, row, header, fields)
    quotes: dict = field(default_factory=dict)       # (source, batch_id, page, pos) -> Quote

    def read(self, name: str):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()


def load(folder: str, batch_ts: datetime) -> Tables:
    t = Tables(folder, batch_ts)
    for p in t.read("gecko_pages"):
        t.pages.setdefault((p["poll"], p["page"]), p)
    for (poll, page), p in sorted(t.pages.items()):
        body, ok = loads(p["body"])
        if ok and isinstance(body, list):
            t.items += [(poll, page, i, e) for i, e in enumerate(body) if isinstance(e, dict)]
    for row in t.read("paprika_tickers"):
        body, ok = loads(row["body"])
        if ok and isinstance(body, dict) and body:
            t.tickers.append((row, body))
    for d in t.read("csv_drops"):
        header, n = None, 0
        for rec in csv_records(d["content"]):
            if len(rec) == 1 and (rec[0] is None or not rec[0].strip()):
                continue
            if header is None:
                header = rec
                continue
            t.csv_rows.append((d["file_id"], d["modified_at"], n, header, rec))
            n += 1

    for poll, page, pos, e in t.items:
        ms = [(e.get(k), k in e) for k, _, _ in MARKET_MEASURES]
        ev = event_time(e.get("last_updated"))
        t.quotes[("coingecko", poll, page, pos)] = normalize(e.get("symbol"), e.get("name"), ms, ev, batch_ts)
    for row, body in t.tickers:
        usd = body.get("quotes")
        usd = usd.get("USD") if isinstance(usd, dict) else None
        usd = usd if isinstance(usd, dict) else {}
        ms = [(usd.get(k), k in usd) for k in TICKER_MEASURES]
        ev = event_time(body.get("last_updated"))
        key = ("coinpaprika", row["poll"], 0, row["response_id"])
        t.quotes[key] = normalize(body.get("symbol"), body.get("name"), ms, ev, batch_ts)
    seen = {}
    for file_id, modified_at, n, header, fields in sorted(t.csv_rows, key=lambda r: (r[1], r[0], r[2])):
        get = lambda c: csv_field(header, fields, c)
        price, cap = get("price_usd"), get("market_cap")
        ms = [(price, price is not None), (cap, cap is not None), (None, False), (None, False)]
        q = normalize(get("symbol"), get("name"), ms, None, batch_ts)
        if q.reject_reason is None and q.price is not None:
            k = seen.get(q.symbol, 0)
            seen[q.symbol] = k + 1
            q.timestamp = batch_ts + timedelta(microseconds=k)
        t.quotes[("csv", file_id, 0, n)] = q
    return t


def csv_field(header, fields, name):
    if name not in header:
        return None
    i = header.index(name)
    return fields[i] if i < len(fields) else None


def csv_row_id(header, fields, row) -> str:
    if "symbol" not in header:
        part = ""
    elif header.index("symbol") >= len(fields):
        part = "None"
    else:
        part = fields[header.index("symbol")] or ""
    return f"{row}_{part}"


def arrival(t: Tables, key):
    if key[0] == "csv":
        modified = {f: m for f, m, *_ in t.csv_rows}
        return (modified[key[1]], key[1], key[3])
    return key[1:]


def coin_id(source: str, symbol: str) -> str:
    return md5(f"{source}:{symbol}")


def accepted(t: Tables):
    return {k: q for k, q in t.quotes.items() if q.reject_reason is None}


def priced(t: Tables):
    return {k: q for k, q in accepted(t).items() if q.price is not None}


def in_arrival_order(t: Tables, quotes: dict):
    modified = {f: m for f, m, *_ in t.csv_rows}

    def order(k):
        return (k[0], (modified[k[1]], k[1], k[3]) if k[0] == "csv" else k[1:])

    return sorted(quotes, key=order)


def first_quote_per_key(t: Tables) -> dict:
    """(coin_id, timestamp, source) -> record key of its first arrival."""
    quotes = priced(t)
    first = {}
    for k in in_arrival_order(t, quotes):
        q = quotes[k]
        first.setdefault((coin_id(k[0], q.symbol), utc(q.timestamp), k[0]), k)
    return first


def last_name_per_coin(t: Tables) -> dict:
    quotes = accepted(t)
    names = {}
    for k in in_arrival_order(t, quotes):
        q = quotes[k]
        entry = names.setdefault((k[0], q.symbol), [None, set()])
        entry[0] = q.name
        entry[1].add(q.name)
    return {k: (v[0], len(v[1])) for k, v in names.items()}


def marks(t: Tables) -> dict:
    """Each source's current high-water mark: the newest patch that set one."""
    out = {}
    for c in sorted(t.read("etl_checkpoints"), key=lambda c: c["version"]):
        if c["last_successful_timestamp"] is not None:
            out[c["source_name"]] = utc(c["last_successful_timestamp"])
    return out


def _id_text(record):
    """A record's own id field as text (a number keeps its digits), else None."""
    v = record.get("id")
    return v if isinstance(v, str) else None


def gated_records(t: Tables, use_marks: bool = True) -> dict:
    """source -> [(landed key, Quote, provider id, record id)] as one incremental run takes them.

    The provider id is what the raw table keeps (the coin_ref for tickers);
    the record id is the id field of the record itself.  Without
    ``use_marks`` no record is dropped as old.
    """
    mk = marks(t) if use_marks else {}

    def new(source, ev):
        m = mk.get(source)
        return m is None or ev is None or utc(ev) > m

    stop = {}
    for (poll, page), p in t.pages.items():
        body, ok = loads(p["body"])
        if p["body"] is None or (ok and isinstance(body, list) and not body):
            stop[poll] = min(stop.get(poll, 1 << 30), page)
    gecko = []
    for poll, page, pos, e in t.items:
        q = t.quotes[("coingecko", poll, page, pos)]
        if page <= 3 and page < stop.get(poll, 1 << 30) and new("coingecko", q.event_ts):
            gecko.append((("coingecko", poll, page, pos), q, _id_text(e), _id_text(e)))
    by_ref = {}
    for row, body in t.tickers:
        by_ref.setdefault((row["poll"], row["coin_ref"]), []).append((row, body))
    paprika = []
    for c in sorted(t.read("paprika_catalog"), key=lambda c: (c["poll"], c["pos"])):
        entry, ok = loads(c["entry"])
        ref = entry.get("id") if ok and isinstance(entry, dict) and is_text(entry.get("id")) else None
        if c["pos"] >= 100 or ref is None:
            continue
        for row, body in sorted(by_ref.get((c["poll"], ref), []), key=lambda rb: rb[0]["response_id"]):
            q = t.quotes[("coinpaprika", row["poll"], 0, row["response_id"])]
            if new("coinpaprika", q.event_ts):
                paprika.append((("coinpaprika", c["poll"], 0, c["pos"]), q, row["coin_ref"], _id_text(body)))
    cm = mk.get("csv")
    files = {d["file_id"] for d in t.read("csv_drops") if cm is None or utc(d["modified_at"]) > cm}
    rows = [
        (("csv", f, 0, n), t.quotes[("csv", f, 0, n)], csv_row_id(h, x, n), None)
        for f, _, n, h, x in sorted(t.csv_rows, key=lambda r: (r[1], r[0], r[2])) if f in files
    ]
    return {"coingecko": gecko, "coinpaprika": paprika, "csv": rows, "_files": len(files)}
