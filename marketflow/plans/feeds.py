"""Feeds as data: how each source's landed input becomes landed records in common-quote form.

A ``Feed`` has a source name, a gate (record event time or file modification
time) and a builder.  The builder reads the landed tables it needs from a
``tables`` object (anything with ``.table(name)``: a ``Landing`` folder or one
stream micro-batch) and returns the records of one run, each with its
arrival order, provider id, raw JSON text and normalized columns.  One
normalizer serves every feed; adding a source means adding a ``Feed``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.operators.normalize import (
    MARKET_FIELDS,
    TICKER_FIELDS,
    FieldMap,
    normalize_json,
    normalize_text,
    tag,
)
from marketflow.sources import catalog as C
from marketflow.sources import csv_files as CSV
from marketflow.sources import market_pages as MP

RECORD_GATE = "record"
FILE_GATE = "file"

LANDED_COLUMNS = (
    "source", "batch_id", "page", "pos", "response_id", "arrival", "source_id", "raw_data", "symbol", "name",
    "price_usd", "market_cap_usd", "volume_24h_usd", "price_change_24h", "event_ts", "timestamp",
    "stamped", "identity_reason", "reject_reason",
)


class FrameTables:
    """Landed tables given directly as DataFrames (for example one stream micro-batch)."""

    def __init__(self, frames: dict[str, DataFrame], fallback=None):
        self.frames = frames
        self.fallback = fallback

    def table(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if self.fallback is None:
            raise KeyError(name)
        return self.fallback.table(name)


@dataclass(frozen=True)
class Built:
    """What a feed gives one run: its records, and how many files passed a file gate."""

    records: DataFrame
    files: int | None = None


@dataclass(frozen=True)
class Feed:
    source: str
    gate: str
    build: Callable[[object, object, object], Built]

    def records(self, tables, mark, batch_ts) -> Built:
        return self.build(tables, mark, batch_ts)

    def each(self, tables) -> Built:
        """Records of many batches, each of them a run of its own.

        Files are stamped from the time they were modified.  Other records without a time
        of their own have a null timestamp, for the clock of their run.
        """
        if self.gate == FILE_GATE:
            return self.build(tables, None, F.col("modified_at"))
        return self.build(tables, None, F.lit(None).cast("timestamp"))


def _landed(df: DataFrame) -> DataFrame:
    if "response_id" not in df.columns:  # only tickers are responses of their own
        df = df.withColumn("response_id", F.lit(0).cast("bigint"))
    return df.select(*LANDED_COLUMNS)


def _spread(rows: DataFrame, batch_ts, *keys: str) -> DataFrame:
    """Deal out the rows of many batches over all tasks: few bytes of JSON are much work to normalize."""
    if not isinstance(batch_ts, Column):
        return rows
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def market_records(tables, mark, batch_ts, pages: int = 3, source: str = "coingecko",
                   fields: FieldMap = MARKET_FIELDS) -> Built:
    """Quotes of the first ``pages`` pages of every poll, stopping at an empty page."""
    top = MP.top_market_pages(tables.table("gecko_pages"), pages)
    items = MP.market_items(_spread(top, batch_ts, "poll", "page"))
    norm = normalize_json(items, "item", fields, batch_ts)
    tagged = tag(norm, source, "poll", "page", "pos", (F.col("poll"), F.col("page"), F.col("pos")))
    return Built(
        _landed(tagged.withColumns({"source_id": F.col("provider_id"), "raw_data": F.to_json("item")}))
    )


def paired_tickers(catalog: DataFrame, tickers: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` listed coins of each poll with their usable tickers' bodies."""
    head = C.catalog_head(catalog, n).where(F.col("coin_ref").isNotNull())
    bodies = C.ticker_bodies(tickers).select("poll", "coin_ref", "response_id", "body")
    return head.join(bodies, ["poll", "coin_ref"], "inner")


def ticker_records(tables, mark, batch_ts, n: int = 100, source: str = "coinpaprika",
                   fields: FieldMap = TICKER_FIELDS) -> Built:
    """Tickers of the first ``n`` catalog entries of every poll, in (poll, position, response) order."""
    pairs = paired_tickers(tables.table("paprika_catalog"), tables.table("paprika_tickers"), n)
    norm = normalize_json(_spread(pairs, batch_ts, "poll", "coin_ref"), "body", fields, batch_ts)
    tagged = tag(
        norm, source, "poll", None, "pos", (F.col("poll"), F.col("pos"), F.col("response_id"))
    )
    return Built(
        _landed(tagged.withColumns({"source_id": F.col("coin_ref"), "raw_data": F.to_json("body")}))
    )


def csv_records(tables, mark, batch_ts, source: str = "csv") -> Built:
    """Rows of the file versions modified after the mark, in (modified_at, file_id, row) order.

    With a column as ``batch_ts`` each file is a run of its own.
    """
    files = CSV.scan_modified_files(tables.table("csv_drops"), mark)
    count = files.count()
    tokens = CSV.csv_tokens(files)
    rows = tokens.select(
        "file_id", "row", "modified_at", "header", "fields",
        *[CSV.column(c).alias(c) for c in CSV.CSV_COLUMNS],
    )
    if isinstance(batch_ts, Column):
        norm = normalize_text(rows.withColumn("_run", F.col("file_id")), batch_ts, run="_run")
    else:
        norm = normalize_text(rows, batch_ts)
    tagged = tag(
        norm, source, "file_id", None, "row",
        (F.unix_micros("modified_at"), F.col("file_id"), F.col("row")),
    )
    return Built(
        _landed(tagged.withColumns({"source_id": CSV.row_id(), "raw_data": CSV.raw_json()})),
        files=count,
    )


def json_feed(source: str, reader: Callable[[object], DataFrame], fields: FieldMap) -> Feed:
    """A further JSON feed: ``reader(tables)`` gives rows with batch_id, page, pos and variant ``item``.

    It gets run tracking, checkpoints, raw landing and the shared quote tables
    from the same pipeline as the built-in feeds, with no new ingestion code.
    """

    def build(tables, mark, batch_ts) -> Built:
        rows = reader(tables)
        norm = normalize_json(rows, "item", fields, batch_ts)
        tagged = tag(
            norm, source, "batch_id", "page", "pos", (F.col("batch_id"), F.col("page"), F.col("pos"))
        )
        return Built(
            _landed(tagged.withColumns({"source_id": F.col("provider_id"), "raw_data": F.to_json("item")}))
        )

    return Feed(source, RECORD_GATE, build)


COINGECKO = Feed("coingecko", RECORD_GATE, market_records)
COINPAPRIKA = Feed("coinpaprika", RECORD_GATE, ticker_records)
CSV_FEED = Feed("csv", FILE_GATE, csv_records)
# The order in which a full cycle runs the sources.
DEFAULT_FEEDS = (COINPAPRIKA, COINGECKO, CSV_FEED)
FEEDS = {f.source: f for f in DEFAULT_FEEDS}
