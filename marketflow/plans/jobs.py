"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds the landed feeds (``gecko_pages``, ``paprika_catalog``,
``paprika_tickers``, ``csv_drops``) and a snapshot of the stored tables
(``coins``, ``market_data``, ``prices``, ``etl_runs``, ``etl_checkpoints``), one
Parquet dataset each.  Read-only jobs answer straight from them.  Jobs that
write (ingest runs, merges, ledger changes) open a warehouse in a new folder
under the session's ``spark.checkpoint.dir`` layered over that snapshot, so
the snapshot itself is never modified, and return what they wrote.

Parameters have defaults so every job can run as it is; the run clock
defaults to ``DEFAULT_BATCH_TS``.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow import schemas
from marketflow.functions import ids
from marketflow.functions import json as J
from marketflow.functions import numbers as N
from marketflow.functions import text as T
from marketflow.functions import times
from marketflow.operators import bars as B
from marketflow.operators import checkpoints as CP
from marketflow.operators import feed_schemas as FS
from marketflow.operators import integrity as I
from marketflow.operators import merge as M
from marketflow.operators import normalize as NZ
from marketflow.operators import quotes as Q
from marketflow.operators import runs as R
from marketflow.plans import feeds as FD
from marketflow.plans import ingest as IG
from marketflow.plans import rebuild
from marketflow.sources import catalog as C
from marketflow.sources import csv_files as CSV
from marketflow.sources import market_pages as MP
from marketflow.sources.tables import Landing, Warehouse, scratch_dir
from marketflow.sources.tables import scan_table as read_stored

DEFAULT_BATCH_TS = datetime(2025, 4, 1, tzinfo=timezone.utc)
DEFAULT_REWIND = datetime(2025, 3, 20, tzinfo=timezone.utc)


def _ready(spark: SparkSession) -> None:
    # Stored times are UTC instants; results are rendered in UTC.
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def landing(spark: SparkSession, folder: str) -> Landing:
    _ready(spark)
    return Landing(spark, folder)


def stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    _ready(spark)
    return read_stored(spark, folder, name)


def warehouse(spark: SparkSession, folder: str, purpose: str) -> Warehouse:
    """A fresh writable store over the snapshot in ``folder``."""
    _ready(spark)
    return Warehouse(spark, scratch_dir(spark, purpose), seed=folder)


# ---------------------------------------------------------------- common inputs
def _items(spark, folder) -> DataFrame:
    return MP.market_items(MP.distinct_pages(landing(spark, folder).table("gecko_pages")))


def _bodies(spark, folder) -> DataFrame:
    return C.ticker_bodies(landing(spark, folder).table("paprika_tickers"))


def _csv_rows(spark, folder, mark=None) -> DataFrame:
    drops = CSV.scan_modified_files(landing(spark, folder).table("csv_drops"), mark)
    return CSV.csv_tokens(drops).select(
        "file_id", "row", "modified_at", "header", "fields",
        *[CSV.column(c).alias(c) for c in CSV.CSV_COLUMNS],
    )


def common_quotes(spark: SparkSession, folder: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    """Every landed record of the three feeds in common-quote form, with its arrival order."""
    markets = NZ.tag(
        NZ.normalize_json(_items(spark, folder), "item", NZ.MARKET_FIELDS, batch_ts),
        "coingecko", "poll", "page", "pos", (F.col("poll"), F.col("page"), F.col("pos")),
    )
    tickers = NZ.tag(
        NZ.normalize_json(_bodies(spark, folder), "body", NZ.TICKER_FIELDS, batch_ts),
        "coinpaprika", "poll", None, "response_id", (F.col("poll"), F.lit(0), F.col("response_id")),
    )
    rows = NZ.tag(
        NZ.normalize_text(_csv_rows(spark, folder), batch_ts),
        "csv", "file_id", None, "row",
        (F.unix_micros("modified_at"), F.col("file_id"), F.col("row")),
    )
    cols = [*NZ.QUOTE_COLUMNS, "arrival", "identity_reason", "stamped"]
    return NZ.union_sources(*(f.select(*cols) for f in (markets, tickers, rows)))


def _event_time_rows(spark, folder) -> DataFrame:
    items = _items(spark, folder).select(
        F.lit("coingecko").alias("source"), F.col("poll").alias("batch_id"), "page",
        F.col("pos").cast("bigint").alias("pos"), J.field(F.col("item"), "$.last_updated").alias("lu"),
    )
    bodies = _bodies(spark, folder).select(
        F.lit("coinpaprika").alias("source"), F.col("poll").alias("batch_id"),
        F.lit(0).cast("int").alias("page"), F.col("response_id").alias("pos"),
        J.field(F.col("body"), "$.last_updated").alias("lu"),
    )
    return items.unionByName(bodies).select(
        "source", "batch_id", "page", "pos", F.to_json("lu").alias("raw"),
        times.parse_event_time(F.col("lu")).alias("event_ts"),
    )


def _mark(spark, folder, source: str):
    return CP.mark_of(stored(spark, folder, "etl_checkpoints"), source)


# ------------------------------------------------------------------- functions
def canonical_symbols(spark: SparkSession, folder: str) -> DataFrame:
    items = _items(spark, folder)
    sym = J.string_field(F.col("item"), "$.symbol")
    name = J.string_field(F.col("item"), "$.name")
    return items.where(sym.isNotNull() & name.isNotNull()).select(
        "poll", "page", "pos", T.canonical_symbol(sym).alias("symbol"), T.canonical_name(name).alias("name")
    )


_DECIMAL_FIELDS = (
    ("current_price", N.PRICE),
    ("market_cap", N.MARKET_CAP),
    ("total_volume", N.VOLUME),
    ("price_change_percentage_24h", N.CHANGE),
)


def clean_decimals(spark: SparkSession, folder: str) -> DataFrame:
    items = _items(spark, folder)
    entries = []
    for name, measure in _DECIMAL_FIELDS:
        sub = J.field(F.col("item"), f"$.{name}")
        value, overflow = N.parse_decimal(N.decimal_text_from_variant(sub), measure)
        entries.append(
            F.struct(
                F.lit(name).alias("field"), F.to_json(sub).alias("raw"),
                value.cast("decimal(38,8)").alias("value"), F.coalesce(overflow, F.lit(False)).alias("overflow"),
            )
        )
    return items.select("poll", "page", "pos", F.explode(F.array(*entries)).alias("e")).select(
        "poll", "page", "pos", "e.field", "e.raw", "e.value", "e.overflow"
    )


def parse_event_times(spark: SparkSession, folder: str) -> DataFrame:
    return _event_time_rows(spark, folder)


def fill_timestamps(spark: SparkSession, folder: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    rows = _event_time_rows(spark, folder)
    return rows.select(
        "source", "batch_id", "page", "pos",
        times.fill_timestamp(F.col("event_ts"), NZ.as_timestamp(batch_ts)).alias("timestamp"),
        F.col("event_ts").isNull().alias("stamped"),
    )


def align_time_zones(spark: SparkSession, folder: str) -> DataFrame:
    mark = _mark(spark, folder, "coingecko")
    mark_col = F.lit(None).cast("timestamp") if mark is None else NZ.as_timestamp(mark)
    rows = _items(spark, folder).select(
        "poll", "page", "pos", times.parse_event_time(J.field(F.col("item"), "$.last_updated")).alias("event_ts")
    )
    return rows.where(F.col("event_ts").isNotNull()).select(
        "poll", "page", "pos", "event_ts", (mark_col.isNull() | (F.col("event_ts") > mark_col)).alias("after_mark")
    )


def extract_json_fields(spark: SparkSession, folder: str) -> DataFrame:
    b, text = F.col("body"), F.col("body_text")
    bodies = C.ticker_bodies(landing(spark, folder).table("paprika_tickers"), keep_text=True)
    return bodies.select(
        "response_id",
        *[
            J.scalar_text(b, f"$.quotes.USD.{k}", text).alias(k)
            for k in ("price", "market_cap", "volume_24h", "percent_change_24h")
        ],
    )


def encode_json(spark: SparkSession, folder: str) -> DataFrame:
    return CSV.encode_json(landing(spark, folder).table("csv_drops"))


def decode_checkpoint_data(spark: SparkSession, folder: str) -> DataFrame:
    return CP.decode_checkpoint_data(stored(spark, folder, "etl_checkpoints"))


def audit_columns(spark: SparkSession, folder: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    return NZ.audit_columns(common_quotes(spark, folder, batch_ts), batch_ts)


def render_measures(spark: SparkSession, folder: str) -> DataFrame:
    return Q.render_measures(stored(spark, folder, "market_data"))


def format_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return stored(spark, folder, "etl_runs").select(
        "run_id", times.iso_text(F.col("started_at")).alias("started_at"),
        times.iso_text(F.col("completed_at")).alias("completed_at"),
    )


# --------------------------------------------------------------------- ingest
def _ingest(spark, folder, source: str, batch_ts) -> DataFrame:
    wh = warehouse(spark, folder, f"ingest-{source}")
    result = IG.ingest_source(wh, landing(spark, folder), FD.FEEDS[source], batch_ts)
    if result.status != R.SUCCESS:
        raise RuntimeError(f"{source} run failed: {result.error}")
    return IG.appended_facts(wh, result.run_id)


def ingest_coingecko(spark: SparkSession, folder: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    return _ingest(spark, folder, "coingecko", batch_ts)


def ingest_coinpaprika(spark: SparkSession, folder: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    return _ingest(spark, folder, "coinpaprika", batch_ts)


def ingest_csv(spark: SparkSession, folder: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    return _ingest(spark, folder, "csv", batch_ts)


def ingest_all(spark: SparkSession, folder: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    wh = warehouse(spark, folder, "ingest-all")
    return IG.results_frame(spark, IG.ingest_all(wh, landing(spark, folder), batch_ts))


def rewind_and_replay(spark: SparkSession, folder: str, source: str = "coingecko",
                      rewind_to=DEFAULT_REWIND, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    wh = warehouse(spark, folder, f"replay-{source}")
    result = IG.rewind_and_replay(wh, landing(spark, folder), FD.FEEDS[source], rewind_to, batch_ts)
    if result.status != R.SUCCESS:
        raise RuntimeError(f"{source} replay failed: {result.error}")
    return IG.appended_facts(wh, result.run_id)


def _every_ticker(tables) -> DataFrame:
    from marketflow.operators.ordinals import slice_positions

    bodies = C.ticker_bodies(tables.table("paprika_tickers"))
    # Tickers arrive in response order within a poll.  A poll may hold any
    # share of the table, so the order is kept as (page, pos) pairs over range
    # slices rather than one number that sorts the whole poll in one task.
    placed = slice_positions(bodies, ["poll"], ["response_id"], "page", "pos")
    return placed.select(F.col("poll").alias("batch_id"), "page", "pos", F.col("body").alias("item"))


# A further feed plugged in without ingestion code: every usable ticker,
# whether or not its coin is among the first hundred listed.
TICKER_ARCHIVE = FD.json_feed("ledgerfeed", _every_ticker, NZ.TICKER_FIELDS)


def custom_source(spark: SparkSession, folder: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    wh = warehouse(spark, folder, "custom-source")
    result = IG.ingest_source(wh, landing(spark, folder), TICKER_ARCHIVE, batch_ts)
    if result.status != R.SUCCESS:
        raise RuntimeError(f"custom feed run failed: {result.error}")
    return IG.appended_facts(wh, result.run_id)


def fail_interrupted_runs(spark: SparkSession, folder: str, now=DEFAULT_BATCH_TS,
                          started_before=None) -> DataFrame:
    wh = warehouse(spark, folder, "restart-sweep")
    runs = wh.etl_runs()
    swept = R.fail_interrupted_runs(runs, now, started_before)
    wh.append("run_events", R.interrupted_finish_events(runs, now, started_before))
    return swept


def evolve_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the two mark columns from a copy of the checkpoint table, then add them back."""
    _ready(spark)
    path = scratch_dir(spark, "evolve") + "/etl_checkpoints"
    removed = ("last_successful_timestamp", "last_run_id")
    table = stored(spark, folder, "etl_checkpoints")
    table.select(*[c for c in table.columns if c not in removed]).write.parquet(path + "/v1")
    # Upgrade: the declared schema names the columns again; files without them read as null.
    return spark.read.schema(schemas.ETL_CHECKPOINTS).parquet(path + "/v1")


# ---------------------------------------------------------------------- merge
def _accepted(spark, folder, batch_ts) -> DataFrame:
    return M.accepted(common_quotes(spark, folder, batch_ts))


def upsert_coins(spark: SparkSession, folder: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    wh = warehouse(spark, folder, "upsert-coins")
    names = M.last_name_per_coin(_accepted(spark, folder, batch_ts))
    wh.append("coins", M.coin_changes(wh.coins(), names, batch_ts))
    return wh.coins()


def _priced_batch(spark, folder, batch_ts) -> DataFrame:
    """The valid records of a batch, parsed once and kept in the shared folder."""
    path = scratch_dir(spark, "batch")
    M.priced(common_quotes(spark, folder, batch_ts)).write.parquet(path)
    return spark.read.parquet(path)


def _insert(spark, folder, table: str, batch_ts, with_change: bool) -> DataFrame:
    wh = warehouse(spark, folder, f"insert-{table}")
    valid = _priced_batch(spark, folder, batch_ts)
    fresh = M.new_facts(valid, M.stored_keys_near(wh.facts(table), valid), batch_ts, with_change=with_change)
    staging = wh.path("_staging/" + table)
    fresh.write.parquet(staging)
    appended = spark.read.parquet(staging)
    id_col = schemas.STORED[table].fields[0].name
    key_id = ids.fact_row_id(table)
    wh.append(table, appended.withColumn(id_col, key_id).select(*[f.name for f in schemas.STORED[table].fields]))
    return appended


def insert_market_data(spark: SparkSession, folder: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    return _insert(spark, folder, "market_data", batch_ts, True)


def insert_prices(spark: SparkSession, folder: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    return _insert(spark, folder, "prices", batch_ts, False)


def resolve_coin_ids(spark: SparkSession, folder: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    quotes = common_quotes(spark, folder, batch_ts).where(F.col("reject_reason").isNull())
    joined = M.resolve_coin_ids(quotes, stored(spark, folder, "coins"))
    return joined.select("source", "batch_id", "page", "pos", "symbol", F.col("stored_coin_id").alias("coin_id"))


def anti_join_existing(spark: SparkSession, folder: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    valid = _priced_batch(spark, folder, batch_ts)
    kept = M.anti_join_existing(valid, M.stored_keys_near(stored(spark, folder, "market_data"), valid))
    return kept.select("source", "batch_id", "page", "pos", "coin_id", "timestamp")


def resolve_stored_facts(spark: SparkSession, folder: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    valid = _priced_batch(spark, folder, batch_ts)
    out = M.resolve_stored_facts(valid, M.facts_near(stored(spark, folder, "market_data"), valid))
    return out.select("source", "batch_id", "page", "pos", "is_new", "price_usd", "market_cap_usd")


def first_quote_per_key(spark: SparkSession, folder: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    valid = M.priced(common_quotes(spark, folder, batch_ts))
    first = M.first_quote_per_key(valid.select(*M.KEY, "arrival", "batch_id", "page", "pos", "price_usd"))
    return first.select("source", "batch_id", "page", "pos", "coin_id", "timestamp", "price_usd")


def last_name_per_coin(spark: SparkSession, folder: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    return M.last_name_per_coin(_accepted(spark, folder, batch_ts))


# ----------------------------------------------------------------- incremental
def filter_new_records(spark: SparkSession, folder: str) -> DataFrame:
    rows = _event_time_rows(spark, folder)
    flagged = CP.filter_new_records(rows, stored(spark, folder, "etl_checkpoints"))
    return flagged.select("source", "batch_id", "page", "pos", "event_ts", "kept")


def lookup_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    return CP.lookup_checkpoints(stored(spark, folder, "etl_checkpoints")).select(*CP.STATE_COLUMNS)


def _gated(spark, folder, feed: FD.Feed, batch_ts):
    mark = _mark(spark, folder, feed.source)
    built = feed.records(landing(spark, folder), mark, batch_ts)
    records = built.records
    if feed.gate == FD.RECORD_GATE:
        mark_col = F.lit(None).cast("timestamp") if mark is None else NZ.as_timestamp(mark)
        records = records.where(CP.is_new(F.col("event_ts"), mark_col))
    return records, mark, built.files


def ingest_counts(spark: SparkSession, folder: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    parts = []
    for feed in FD.DEFAULT_FEEDS:
        records, _, _ = _gated(spark, folder, feed, batch_ts)
        valid = F.col("reject_reason").isNull() & F.col("price_usd").isNotNull()
        parts.append(records.select(F.lit(feed.source).alias("source"), F.lit(1).alias("n"), valid.cast("int").alias("v")))
    zeros = spark.createDataFrame([(f.source, 0, 0) for f in FD.DEFAULT_FEEDS], "source string, n int, v int")
    u = zeros
    for p in parts:
        u = u.unionByName(p)
    return u.groupBy("source").agg(
        F.sum("n").cast("bigint").alias("ingested"), F.sum("v").cast("bigint").alias("normalized")
    )


def high_water_marks(spark: SparkSession, folder: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    rows = []
    for feed in FD.DEFAULT_FEEDS:
        records, mark, files = _gated(spark, folder, feed, batch_ts)
        if feed.gate == FD.FILE_GATE:
            new = IG.to_utc(batch_ts) if files else mark
        else:
            valid = F.col("reject_reason").isNull() & F.col("price_usd").isNotNull() & ~F.col("stamped")
            us = records.agg(F.unix_micros(F.max(F.when(valid, F.col("event_ts")))).alias("m")).first()["m"]
            new = times.utc_from_micros(us) if us is not None else mark
        rows.append((feed.source, mark, new))
    return spark.createDataFrame(rows, "source string, old_mark timestamp, new_mark timestamp")


def land_raw(spark: SparkSession, folder: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    """Append every feed's new records to the raw table as they are, and return them."""
    wh = warehouse(spark, folder, "land-raw")
    landed = [*schemas.RECORD_KEY, "source_id", "raw_data"]
    parts = []
    for feed in FD.DEFAULT_FEEDS:
        records, _, _ = _gated(spark, folder, feed, batch_ts)
        parts.append(records.select(*landed, F.struct(F.lit(feed.source), "arrival").alias("arrival")))
    raw = reduce(DataFrame.unionByName, parts).repartitionByRange("arrival").sortWithinPartitions("arrival")
    ids = F.monotonically_increasing_id().alias("raw_id"), F.lit(None).cast("bigint").alias("run_id")
    raw = raw.withColumn("pos", F.col("pos").cast("int")).select(*ids, *landed, NZ.as_timestamp(batch_ts).alias("ingested_at"))
    wh.append("raw_records", raw)
    # The store is new, so what was appended to it is just this batch.
    return wh.appended("raw_records", schemas.RAW_RECORDS).select(*landed, "ingested_at")


# ------------------------------------------------------------------ normalize
def normalize_markets(spark: SparkSession, folder: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    return NZ.normalize_markets(_items(spark, folder), batch_ts)


def normalize_tickers(spark: SparkSession, folder: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    return NZ.normalize_tickers(_bodies(spark, folder), batch_ts)


def normalize_csv(spark: SparkSession, folder: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    return NZ.normalize_csv(_csv_rows(spark, folder), batch_ts)


def union_sources(spark: SparkSession, folder: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    return common_quotes(spark, folder, batch_ts).select(*NZ.QUOTE_COLUMNS)


def require_identity(spark: SparkSession, folder: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    return NZ.require_identity(common_quotes(spark, folder, batch_ts))


def require_price(spark: SparkSession, folder: str, batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    return NZ.require_price(common_quotes(spark, folder, batch_ts))


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    names = ("coins", "market_data", "prices", "etl_checkpoints", "etl_runs")
    return I.check_constraints(*[stored(spark, folder, n) for n in names])


def quarantine_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean coins and facts, and the rows taken out of them; the latter with their reasons."""
    tables = {n: stored(spark, folder, n) for n in ("coins", "market_data", "prices")}
    return I.quarantine(tables, scratch_dir(spark, "quarantine"))


def raw_records_by_run(spark: SparkSession, folder: str, run: int | None = None) -> DataFrame:
    """The raw records that runs landed, with the run's status and whether another run had them before."""
    return R.raw_records_by_run(stored(spark, folder, "raw_records"), stored(spark, folder, "etl_runs"), run)


# --------------------------------------------------------------------- quotes
def _base(spark, folder, symbol=None, source=None, start_date=None, end_date=None) -> DataFrame:
    return Q.filtered_quotes(
        stored(spark, folder, "market_data"), stored(spark, folder, "coins"),
        symbol, source, start_date, end_date,
    )


def quote_page(spark: SparkSession, folder: str, page: int = 1, page_size: int = 50, symbol=None,
               source=None, start_date=None, end_date=None) -> DataFrame:
    Q.check_page(page, page_size)
    return Q.quote_page(_base(spark, folder, symbol, source, start_date, end_date), page, page_size)


def count_quotes(spark: SparkSession, folder: str, symbol=None, source=None, start_date=None,
                 end_date=None) -> DataFrame:
    return Q.count_quotes(_base(spark, folder, symbol, source, start_date, end_date))


def page_summary(spark: SparkSession, folder: str, page: int = 1, page_size: int = 50, symbol=None,
                 source=None, start_date=None, end_date=None) -> DataFrame:
    return Q.page_summary(_base(spark, folder, symbol, source, start_date, end_date), page, page_size)


def join_quotes_coins(spark: SparkSession, folder: str) -> DataFrame:
    joined = Q.join_quotes_coins(stored(spark, folder, "market_data"), stored(spark, folder, "coins"))
    return joined.select("quote_id", "coin_id", "symbol", "name", "source", "timestamp")


def filter_symbol(spark: SparkSession, folder: str, s: str | None = "au") -> DataFrame:
    return Q.filter_symbol(stored(spark, folder, "coins"), s).select("coin_id", "symbol", "source")


def filter_source(spark: SparkSession, folder: str, s: str | None = "CoinGecko") -> DataFrame:
    return Q.filter_source(stored(spark, folder, "market_data"), s).select("quote_id", "source")


def filter_time_range(spark: SparkSession, folder: str, start_date="2025-03-10T00:00:00Z",
                      end_date="2025-03-20T00:00:00Z") -> DataFrame:
    return Q.filter_time_range(stored(spark, folder, "market_data"), start_date, end_date).select(
        "quote_id", "timestamp"
    )


def project_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return Q.project_quotes(
        Q.join_quotes_coins(stored(spark, folder, "market_data"), stored(spark, folder, "coins"))
    )


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return I.duplicate_keys(stored(spark, folder, "market_data"))


def reconcile_fact_tables(spark: SparkSession, folder: str) -> DataFrame:
    return I.reconcile_fact_tables(stored(spark, folder, "market_data"), stored(spark, folder, "prices"))


def raw_quote_search(spark: SparkSession, folder: str, s: str | None = "", n: int = 50,
                     batch_ts=DEFAULT_BATCH_TS) -> DataFrame:
    """A quote search straight from the landed market pages, without writing anything."""
    if not isinstance(n, int) or n < 1:
        raise ValueError("n must be a positive integer")
    quotes = NZ.tag(
        NZ.normalize_json(_items(spark, folder), "item", NZ.MARKET_FIELDS, batch_ts),
        "coingecko", "poll", "page", "pos", (F.col("poll"), F.col("page"), F.col("pos")),
    )
    accepted = M.accepted(quotes)
    names = M.last_name_per_coin(accepted).select("source", "symbol", F.col("name").alias("coin_name"))
    facts = M.first_quote_per_key(
        accepted.where(F.col("price_usd").isNotNull()).select(
            *M.KEY, "arrival", "symbol", "price_usd", "market_cap_usd", "volume_24h_usd", "price_change_24h"
        )
    )
    if s:
        facts = facts.where(F.col("symbol").ilike(Q.like_pattern(s)))
    joined = facts.join(names, ["source", "symbol"], "inner")
    order = [F.col("timestamp").desc(), F.col("symbol").asc(), F.col("arrival").asc()]
    from pyspark.sql import Window

    top = joined.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank", "symbol", F.col("coin_name").alias("name"),
        N.render_price(F.col("price_usd")).alias("price_usd"),
        N.render_optional(F.col("market_cap_usd")).alias("market_cap_usd"),
        N.render_optional(F.col("volume_24h_usd")).alias("volume_24h_usd"),
        N.render_optional(F.col("price_change_24h")).alias("price_change_24h"),
        "timestamp",
    )


# --------------------------------------------------------------------- market
def daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    return B.daily_bars(stored(spark, folder, "market_data"), stored(spark, folder, "coins"))


def compare_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return B.compare_feeds(daily_bars(spark, folder))


def market_snapshot(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The market as known at ``as_of``; by default at the newest stored quote time."""
    quotes = stored(spark, folder, "market_data")
    if as_of is None:
        as_of = times.utc_from_micros(quotes.agg(F.unix_micros(F.max("timestamp"))).first()[0]) or DEFAULT_BATCH_TS
    return B.market_snapshot(quotes, stored(spark, folder, "coins"), as_of)


def suspect_prices(spark: SparkSession, folder: str, factor=10) -> DataFrame:
    return B.suspect_prices(stored(spark, folder, "market_data"), factor)


# -------------------------------------------------------------------- raw log
def rebuild_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Coins and facts of the whole raw log, written to a new store."""
    raw = stored(spark, folder, "raw_records")
    return rebuild.rebuild_from_raw(Warehouse(spark, scratch_dir(spark, "rebuilt")), raw)


def feed_schemas(spark: SparkSession, folder: str) -> DataFrame:
    return FS.feed_schemas(stored(spark, folder, "raw_records"))


# ----------------------------------------------------------------------- runs
def source_outages(spark: SparkSession, folder: str) -> DataFrame:
    return R.source_outages(_runs(spark, folder))


def _runs(spark, folder) -> DataFrame:
    return stored(spark, folder, "etl_runs")


def run_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every run from start and finish events, stored as appended event rows."""
    wh = warehouse(spark, folder, "run-ledger")
    events = R.run_events(_runs(spark, folder))
    wh.append("run_events", events)
    stored_events = wh.appended("run_events", schemas.RUN_EVENTS).select(
        *[f.name for f in schemas.RUN_EVENTS.fields]
    )
    return R.fold_run_events(stored_events)


def patch_checkpoints(spark: SparkSession, folder: str, source: str = "coingecko",
                      last_ingested_id=None, last_ingested_timestamp=None, checkpoint_data=None,
                      now=DEFAULT_BATCH_TS) -> DataFrame:
    wh = warehouse(spark, folder, "patch-checkpoints")
    changes = wh.table("etl_checkpoints")
    row = CP.patch_row(spark, changes, source, now, last_ingested_id, last_ingested_timestamp, checkpoint_data)
    wh.append("etl_checkpoints", row)
    return CP.lookup_checkpoints(wh.table("etl_checkpoints")).select(*CP.STATE_COLUMNS)


def advance_checkpoints(spark: SparkSession, folder: str, source: str = "coingecko",
                        run_id: int | None = None, mark=None, last_ingested_id=None,
                        checkpoint_data=None, now=DEFAULT_BATCH_TS) -> DataFrame:
    """Store a successful run's mark.  By default: the source's newest successful run, marked at its start."""
    wh = warehouse(spark, folder, "advance-checkpoints")
    runs = wh.etl_runs()
    if run_id is None:
        row = (
            runs.where((F.col("source_name") == source) & (F.upper("status") == R.SUCCESS))
            .orderBy(F.col("started_at").desc(), F.col("run_id").desc())
            .select("run_id", F.unix_micros("started_at").alias("us"))
            .first()
        )
        if row is not None:
            run_id, mark = row["run_id"], times.utc_from_micros(row["us"])
        else:
            run_id = -1
    changes = wh.table("etl_checkpoints")
    new = CP.advance_row(spark, changes, runs, source, run_id, mark, now, last_ingested_id, checkpoint_data)
    wh.append("etl_checkpoints", new)
    return CP.lookup_checkpoints(wh.table("etl_checkpoints")).select(*CP.STATE_COLUMNS)


def list_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    return CP.list_checkpoints(stored(spark, folder, "etl_checkpoints"))


def run_stats(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    return R.run_stats(_runs(spark, folder), source)


def last_run(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    return R.last_run(_runs(spark, folder), source)


def recent_runs(spark: SparkSession, folder: str, source: str | None = None, limit: int = 10) -> DataFrame:
    return R.recent_runs(_runs(spark, folder), source, limit)


def latest_failure(spark: SparkSession, folder: str) -> DataFrame:
    return R.latest_failure(_runs(spark, folder))


def count_open_runs(spark: SparkSession, folder: str) -> DataFrame:
    return R.count_open_runs(_runs(spark, folder))


def filter_runs(spark: SparkSession, folder: str, status: str | None = None, unfinished: bool | None = None,
                with_error: bool | None = None) -> DataFrame:
    return R.filter_runs(_runs(spark, folder), status, unfinished, with_error)


def project_runs(spark: SparkSession, folder: str) -> DataFrame:
    return R.project_runs(_runs(spark, folder))


def latest_run_per_source(spark: SparkSession, folder: str, lookback: int | None = 3) -> DataFrame:
    return R.latest_run_per_source(_runs(spark, folder), lookback)


def ingest_health(spark: SparkSession, folder: str, lookback: int | None = 3) -> DataFrame:
    _ready(spark)
    from marketflow.sources.tables import read_parquet

    runs = read_parquet(spark, f"{folder.rstrip('/')}/etl_runs.parquet", schemas.ETL_RUNS)
    return R.ingest_health(runs, lookback)


def run_report(spark: SparkSession, folder: str, source: str | None = None, limit: int = 10) -> DataFrame:
    return R.run_report(_runs(spark, folder), source, limit)


# ---------------------------------------------------------------------- scans
def scan_market_pages(spark: SparkSession, folder: str) -> DataFrame:
    return MP.scan_market_pages(landing(spark, folder).table("gecko_pages"))


def scan_coin_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return C.scan_coin_catalog(landing(spark, folder).table("paprika_catalog"))


def scan_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return C.scan_tickers(landing(spark, folder).table("paprika_tickers"))


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    return CSV.scan_csv(landing(spark, folder).table("csv_drops"))


def scan_modified_files(spark: SparkSession, folder: str) -> DataFrame:
    drops = landing(spark, folder).table("csv_drops")
    return CSV.scan_modified_files(drops, _mark(spark, folder, "csv")).select("file_id", "path", "modified_at")


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    return stored(spark, folder, "market_data")


def catalog_head(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    return C.catalog_head(landing(spark, folder).table("paprika_catalog"), n)


def top_market_pages(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    return MP.top_market_pages(landing(spark, folder).table("gecko_pages"), n).drop("body")


def join_catalog_tickers(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    t = landing(spark, folder)
    return C.join_catalog_tickers(t.table("paprika_catalog"), t.table("paprika_tickers"), n)


def csv_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    return CSV.csv_row_ids(landing(spark, folder).table("csv_drops"))


# ------------------------------------------------------------------ streaming
def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed as its own stream, run once to the end of its input; the facts the streams wrote."""
    from marketflow.streaming import ingest_stream as S

    wh = warehouse(spark, folder, "stream-ingest")
    failed = {source: error for source, error in S.run_streams(spark, wh, folder).items() if error}
    if failed:
        raise RuntimeError(f"streams failed after the others had finished: {failed}")
    return S.stream_facts(wh)


def stream_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """The records the streams drop as late: event time at or before the mark in force."""
    from marketflow.streaming import ingest_stream as S

    _ready(spark)
    return S.late_records(spark, folder)


def continuous_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """All feeds at once into an empty store, to the end of the input there is; one row for each batch they ran."""
    from marketflow.streaming.continuous import ContinuousIngest, batch_report

    _ready(spark)
    wh = Warehouse(spark, scratch_dir(spark, "continuous-ingest"))
    wh.ensure_tables()
    errors = ContinuousIngest(spark, wh, folder, once=True).run()
    if errors:
        raise RuntimeError(f"feeds failed: {errors}")
    return batch_report(wh)
