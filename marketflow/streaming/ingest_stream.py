"""Continuous ingestion: each feed as its own Structured Streaming query.

A micro-batch tells which of the feed's natural batches have new rows: polls of
the market pages, polls of the coin catalog and its tickers, or CSV file
versions.  Each of these batches is then read whole from the landed tables and
run in increasing order with its own clock (its greatest ``fetched_at``, or the
file's ``modified_at``).  New batches that arrive together are ingested in one
pass (see ``together``), so catching up takes no more jobs than a single run.

A batch may land in several parts.  When more of its rows arrive after it was
run, it gets another run: the new records are held against the mark that earlier
batches have set by now, and records that landed before are left alone.

Progress is kept twice: Structured Streaming's checkpoint records which
micro-batches finished, and the checkpoint table records each source's mark.
If a run fails, the micro-batch fails and the query stops; on restart the
micro-batch is delivered again, open runs of the feed are first marked failed,
finished batches are skipped, and unfinished ones are redone under the same run.
Every write of a run is safe to repeat, so the facts end up exactly those of
an uninterrupted stream.

Watermarks are not used for late data: a watermark is query-wide, moves with
any row it sees and cannot be rewound, while the feed's mark is per source,
fixed for a batch and must be movable back for replays.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow import schemas
from marketflow.functions import ids
from marketflow.functions.times import utc_from_micros
from marketflow.operators import checkpoints as CP
from marketflow.operators import runs as R
from marketflow.plans import feeds as FD
from marketflow.plans import ingest as IG
from marketflow.sources.pieces import Folders
from marketflow.sources.tables import Landing, Warehouse, scratch_dir
from marketflow.streaming import together as TG

_LOG = logging.getLogger(__name__)
# Notes in a micro-batch's folder that its batches failed together.
APART = "one_by_one"


class BatchFailed(RuntimeError):
    """A run of the stream failed; the micro-batch is redone when the stream restarts."""


def _stream_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A streaming read of a landed table kept as ``<folder>/<name>.parquet``.

    A directory of arriving Parquet files is read as it grows; a single file is
    picked out of its folder with a glob filter.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schemas.LANDED[name])
    local = path.startswith("/") or path.startswith("file:")
    if local and os.path.isfile(path.removeprefix("file:")):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


@dataclass
class StreamFeed:
    """How a stream of one landed table becomes the feed's batches."""

    feed: FD.Feed
    tables: tuple[str, ...]
    batch_key: str
    order: tuple[str, ...]
    clock: str

    def landed(self, landing: Landing, key) -> dict[str, DataFrame]:
        """All landed rows of a batch, by table; the literal filter reaches the Parquet scan."""
        return {name: landing.table(name).where(F.col(self.batch_key) == key) for name in self.tables}


STREAM_FEEDS = {
    "coingecko": StreamFeed(FD.COINGECKO, ("gecko_pages",), "poll", ("poll",), "fetched_at"),
    "coinpaprika": StreamFeed(FD.COINPAPRIKA, ("paprika_catalog", "paprika_tickers"), "poll", ("poll",), "fetched_at"),
    "csv": StreamFeed(FD.CSV_FEED, ("csv_drops",), "file_id", ("modified_at", "file_id"), "modified_at"),
}


def _span(micro: DataFrame, sf: StreamFeed) -> tuple:
    """The least and greatest batch key of a micro-batch."""
    return tuple(micro.agg(F.min(sf.batch_key), F.max(sf.batch_key)).first())


def _found(micro: DataFrame, sf: StreamFeed, landing: Landing, span: tuple) -> DataFrame:
    """Key, clock in epoch microseconds, landed rows and order of every batch that a micro-batch adds to.

    Clock and rows are those of the whole batch as it has landed by now, not of
    the part that happens to arrive in this micro-batch.
    """
    keys = micro.select(sf.batch_key).distinct()
    order = [f"_o{i}" for i in range(len(sf.order))]
    rows = [
        landing.table(name).where(F.col(sf.batch_key).between(*span))  # reaches the Parquet scan
        .select(sf.batch_key, F.col(sf.clock).alias("_clock"), *[F.col(c).alias(o) for c, o in zip(sf.order, order)])
        for name in sf.tables
    ]
    return reduce(DataFrame.unionByName, rows).join(keys, sf.batch_key, "left_semi").groupBy(sf.batch_key).agg(
        F.unix_micros(F.max("_clock")).alias("us"), F.count("*").alias("n"), F.struct(*[F.min(c).alias(c) for c in order]).alias("place")
    )


def _batches(micro: DataFrame, sf: StreamFeed, landing: Landing) -> Iterator[tuple]:
    """(key, clock in epoch microseconds, landed rows) of every batch that a micro-batch adds to, in order."""
    span = _span(micro, sf)
    if span[0] is None:
        return
    for row in _found(micro, sf, landing, span).orderBy("place").toLocalIterator():
        yield row[0], row["us"], row["n"]


def _run_id(source: str, key, rows: int) -> int:
    """A batch keeps its run until more of its rows land."""
    return IG.run_id_for(source, IG._EPOCH, f"{key}#{rows}")


def _earlier(wh: Warehouse, source: str, key, run_id: int) -> IG.Earlier | None:
    """What other finished runs of the same batch left, if there are any."""
    events = wh.appended("run_events", schemas.RUN_EVENTS)
    if events is None:
        return None
    done = events.where((F.col("source_name") == source) & (F.col("status") == R.SUCCESS) & (F.col("batch_id") <= key))
    before = done.agg(
        F.collect_set(F.when((F.col("batch_id") == key) & (F.col("run_id") != run_id), F.col("run_id"))).alias("runs"),
        F.unix_micros(F.max(F.when(F.col("batch_id") < key, F.col("reached")))).alias("reached"),
    ).first()
    if not before["runs"]:
        return None
    checkpoints = wh.table("etl_checkpoints").where(F.col("source_name") == source)
    first = checkpoints.where(F.col("last_run_id").isin(before["runs"])).agg(F.min("version")).first()[0]
    mark = None if first is None else CP.mark_of(checkpoints.where(F.col("version") < first), source)
    marks = [m for m in (mark, utc_from_micros(before["reached"])) if m]
    landed = wh.table("raw_records").where((F.col("source") == source) & (F.col("batch_id") == key))
    return IG.Earlier(max(marks, default=None), landed.where(F.col("run_id").isin(before["runs"])))


def sweep_open_runs(wh: Warehouse, source: str, now) -> None:
    """Mark the feed's runs still open as failed: they were cut short by a stop."""
    runs = wh.etl_runs().where(F.col("source_name") == source)
    events = R.interrupted_finish_events(runs, now)
    if events.limit(1).count():
        wh.append("run_events", events)


def process_micro_batch(wh: Warehouse, landing: Landing, sf: StreamFeed, micro: DataFrame, staging: str,
                        hook: Callable[[str], None] = IG._no_hook, clock: Callable = IG.utc_now) -> None:
    """Ingest every batch of one micro-batch, in order.

    Several batches that are all new are taken together.  If that fails they are run one by one,
    so that only the batch at fault fails.  ``staging`` is a folder of this micro-batch alone.
    """
    folders, own = Folders(wh.spark), False
    together = APART not in folders.names(staging)
    if together and not TG.is_staged(wh, staging):
        own = together = _stage_together(wh, landing, sf, micro, staging)
    if together:
        try:
            finished = TG.has_finished(wh, staging)
            if not finished:
                TG.write_data(wh, sf.feed, staging, hook)
        except IG.Crash:
            raise
        except Exception:
            _LOG.exception("%s: batches failed together and are run one by one", sf.feed.source)
            folders.write_text(f"{staging}/{APART}", "")
        else:
            TG.close_runs(wh, sf.feed, staging, finished, clock, hook)
            if own:
                folders.remove(staging)
            return
    _one_by_one(wh, landing, sf, micro, hook, clock)


def _stage_together(wh: Warehouse, landing: Landing, sf: StreamFeed, micro: DataFrame, staging: str) -> bool:
    """Stage the micro-batch's batches for one pass; False if they have to be run one by one."""
    span = _span(micro, sf)
    if span[0] is None or span[0] == span[1]:
        return False
    spark, source = wh.spark, sf.feed.source
    run_id = ids.long_id(F.lit("run"), F.lit(source), F.lit(0), F.concat_ws("#", sf.batch_key, "n"))  # as _run_id
    folder = f"{staging}/{uuid.uuid4().hex}"
    _found(micro, sf, landing, span).select(
        F.lit(source).alias("source"), F.col(sf.batch_key).alias("batch_id"), run_id.alias("run_id"),
        F.timestamp_micros("us").alias("started_at"), "place",
    ).coalesce(1).write.parquet(folder)
    batches = spark.read.parquet(folder)
    events = wh.appended("run_events", schemas.RUN_EVENTS)
    if events is not None:  # a batch that has run already is finished, or has grown since
        done = events.where((F.col("source_name") == source) & (F.col("status") == R.SUCCESS))
        if not done.join(batches, "batch_id", "left_semi").isEmpty():
            return False

    def landed(some: DataFrame) -> FD.FrameTables:
        keys = some.select(F.col("batch_id").alias(sf.batch_key))
        tables = {name: landing.table(name).where(F.col(sf.batch_key).between(*span)) for name in sf.tables}
        return FD.FrameTables({name: table.join(keys, sf.batch_key, "left_semi") for name, table in tables.items()})

    try:
        TG.stage(wh, sf.feed, batches, landed, staging)
    except Exception:
        _LOG.exception("%s: batches could not be read together and are run one by one", source)
        return False
    return True


def _one_by_one(wh: Warehouse, landing: Landing, sf: StreamFeed, micro: DataFrame, hook, clock) -> None:
    for key, us, rows in _batches(micro, sf, landing):
        source = sf.feed.source
        run_id = _run_id(source, key, rows)
        result = IG.ingest_source(
            wh, FD.FrameTables(sf.landed(landing, key)), sf.feed, utc_from_micros(us), run_id=run_id, clock=clock,
            batch_id=key, earlier=_earlier(wh, source, key, run_id), hook=hook,
        )
        if result.status != R.SUCCESS:
            raise BatchFailed(f"{sf.feed.source} batch {key}: {result.error}")


def start_stream(spark: SparkSession, wh: Warehouse, folder: str, source: str, *,
                 once: bool = True, interval: str = "300 seconds", max_files: int | None = None,
                 hook: Callable[[str], None] = IG._no_hook, clock: Callable = IG.utc_now):
    """Start one feed's stream; ``once`` processes all available input and stops.

    Progress lives under ``<warehouse>/_streams/<source>`` so a restart resumes
    after the last finished micro-batch.  Open runs of the feed are marked
    failed first, since no run of this feed can still be live.
    """
    sf = STREAM_FEEDS[source]
    landing, progress = Landing(spark, folder), wh.path(f"_streams/{source}")
    sweep_open_runs(wh, sf.feed.source, clock())
    # The stream only says which batches have new rows; the rows are read from the landed tables.
    arrivals = [_stream_source(spark, folder, name).select(sf.batch_key) for name in sf.tables]
    stream = reduce(DataFrame.unionByName, arrivals)

    def each(micro: DataFrame, epoch_id: int) -> None:
        process_micro_batch(wh, landing, sf, micro, f"{progress}/staged/{epoch_id}", hook=hook, clock=clock)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", progress)
    if max_files:
        writer = writer.option("maxFilesPerTrigger", max_files)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.queryName(f"ingest_{source}_{abs(hash(wh.root)) % 10**8}").start()


def run_streams(spark: SparkSession, wh: Warehouse, folder: str,
                sources: tuple[str, ...] = ("coinpaprika", "coingecko", "csv"),
                hook: Callable[[str], None] = IG._no_hook, clock: Callable = IG.utc_now) -> dict[str, str | None]:
    """Run all feeds' streams side by side to the end of their input; one feed's failure spares the others.

    Returns each source's error message, or None when its stream finished.
    """
    queries = {source: start_stream(spark, wh, folder, source, once=True, hook=hook, clock=clock) for source in sources}
    errors: dict[str, str | None] = {}
    for source, query in queries.items():
        try:
            query.awaitTermination()
            errors[source] = None
        except Exception as exc:
            errors[source] = str(exc)
    return errors


def stream_facts(wh: Warehouse) -> DataFrame:
    """Every fact the stream's runs appended to market_data."""
    cols = list(schemas.FACT_COLUMNS)
    return wh.facts("market_data").where(F.col("run_id").isNotNull()).select(*cols)


# --------------------------------------------------------------------- late data
def late_records(spark: SparkSession, folder: str, marks: DataFrame | None = None) -> DataFrame:
    """Records a stream drops because their event time is at or before the mark in force.

    The mark in force for a poll is the starting mark raised by the greatest
    usable event time of every earlier poll (a failed-free stream only ever
    raises it), so it is a running maximum over one row per poll rather than
    a replay of the stream.  The landed bodies are parsed once, into a narrow
    table of keys, event times and validity under the session's checkpoint
    folder; the per-poll marks and the late rows are both read from it.
    """
    landing = Landing(spark, folder)
    changes = marks if marks is not None else landing_checkpoints(spark, folder)
    sources = ("coingecko", "coinpaprika")
    valid = F.col("reject_reason").isNull() & F.col("price_usd").isNotNull() & F.col("event_ts").isNotNull()
    parts = [
        _items_with_ids(landing, source).select(
            F.lit(source).alias("source"), "batch_id", F.col("page").cast("int").alias("page"),
            F.col("pos").cast("int").alias("pos"), "response_id", "provider_id", "event_ts", valid.alias("_valid"),
        )
        for source in sources
    ]
    path = scratch_dir(spark, "late-records")
    parts[0].unionByName(parts[1]).write.parquet(path)
    parsed = spark.read.parquet(path)

    start = F.lit(None).cast("timestamp")
    for source in sources:
        mark = CP.mark_of(changes, source)
        if mark is not None:
            start = F.when(F.col("source") == source, F.lit(mark).cast("timestamp")).otherwise(start)
    per_poll = parsed.groupBy("source", "batch_id").agg(
        F.max(F.when(F.col("_valid"), F.col("event_ts"))).alias("_m")
    )
    # One row per source and poll: the running maximum over them is small.
    earlier = Window.partitionBy("source").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    in_force = per_poll.select("source", "batch_id", F.greatest(start, F.max("_m").over(earlier)).alias("mark"))
    dropped = parsed.join(in_force, ["source", "batch_id"]).where(
        F.col("event_ts").isNotNull() & F.col("mark").isNotNull() & (F.col("event_ts") <= F.col("mark"))
    )
    return dropped.select(*schemas.RECORD_KEY, "provider_id", "event_ts", "mark")


def _items_with_ids(landing: Landing, source: str) -> DataFrame:
    feed = FD.FEEDS[source]
    built = feed.records(landing, None, IG._EPOCH)
    records = built.records
    if source == "coingecko":
        return records.withColumn("provider_id", F.col("source_id"))
    from marketflow.functions import json as J

    return records.withColumn(
        "provider_id", J.scalar_text(F.try_parse_json("raw_data"), "$.id")
    )


def landing_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    from marketflow.sources.tables import scan_table

    return scan_table(spark, folder, "etl_checkpoints")
