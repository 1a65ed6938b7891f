"""Many batches of a feed ingested in one pass, with the effects of one run after another.

Each batch has a run of its own: its events, its clock, the mark it is held against and its
checkpoint row.  What a run hands to the next one follows from the batches' order:

* the mark in force for a batch is the stored mark, raised by what the batches before it reach;
* of all records with one fact key the first arriving one is stored, with the clock of its run;
* a coin keeps its last name, and the clock of the last run that changed it.

So every table gets one write for all batches, in the order in which a single run writes.  All that
is to be written is staged first, and each table is noted there once it is written.  A redo goes on
with the first table that is not noted; as a stop may come before the note, every write is safe to repeat.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow import schemas
from marketflow.functions import ids
from marketflow.functions.times import utc_from_micros
from marketflow.operators import checkpoints as CP
from marketflow.operators import merge as M
from marketflow.operators import runs as R
from marketflow.operators.normalize import as_timestamp
from marketflow.plans import ingest as IG
from marketflow.plans.feeds import FILE_GATE, Feed, FrameTables
from marketflow.sources.pieces import Folders
from marketflow.sources.tables import Warehouse

MEASURES = ("price_usd", "market_cap_usd", "volume_24h_usd", "price_change_24h")
NOTE = "complete.json"
WRITTEN = "written"


def _with_marks(batches: DataFrame, start) -> DataFrame:
    """Add the mark in force for each batch; ``newest`` is the time that its own records reach."""
    # One row for each batch, so this order stays small.
    before = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.lit(None).cast("timestamp") if start is None else as_timestamp(start)
    return batches.withColumn("old_mark", F.greatest(start, F.max("newest").over(before)))


def _gated(records: DataFrame, batches: DataFrame) -> DataFrame:
    """The records that are new to their batch's run, with its id and clock."""
    runs = batches.select("batch_id", "run_id", "started_at", "old_mark")
    rows = records.join(runs, "batch_id").where(CP.is_new(F.col("event_ts"), F.col("old_mark")))
    return rows.withColumn("timestamp", F.coalesce("timestamp", "started_at")).drop("old_mark")


def stage(wh: Warehouse, feed: Feed, batches: DataFrame, landed: Callable[[DataFrame], FrameTables], staging: str) -> None:
    """Read and normalize all batches and work out what each comes to; then note that this is complete.

    ``batches`` has source, batch_id, run_id, started_at and place, their order.  ``landed`` gives
    the landed tables of some of them.
    """
    spark, folder = wh.spark, f"{staging}/{uuid.uuid4().hex}"
    start = CP.mark_of(wh.table("etl_checkpoints"), feed.source)
    if feed.gate == FILE_GATE:
        batches = _with_marks(batches.withColumn("newest", F.col("started_at")), start)
        batches = batches.withColumn("taken", CP.is_new(F.col("started_at"), F.col("old_mark")))
        batches.write.parquet(f"{folder}/files")
        batches = spark.read.parquet(f"{folder}/files")
        built = feed.each(landed(batches.where("taken")))
    else:
        built = feed.each(landed(batches))
    built.records.write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")

    valid = F.col("reject_reason").isNull() & F.col("price_usd").isNotNull()
    if feed.gate != FILE_GATE:
        newest = records.where(valid).groupBy("batch_id").agg(F.max("event_ts").alias("newest"))
        batches = _with_marks(batches.join(newest, "batch_id", "left"), start).withColumn("taken", F.lit(True))
    counts = _gated(records, batches).groupBy("batch_id").agg(F.count("*").alias("ingested"), F.count_if(valid).alias("normalized"))
    reached = F.when(CP.is_new(F.col("newest"), F.col("old_mark")), F.col("newest"))
    batches.join(counts, "batch_id", "left").withColumn("reached", reached).fillna(0, ["ingested", "normalized"]).coalesce(1).write.parquet(f"{folder}/batches")

    rows = M.priced(_gated(records, spark.read.parquet(f"{folder}/batches")))
    rows = rows.select(*M.KEY, "arrival", *MEASURES, F.col("started_at").alias("created_at"), "run_id")
    M.first_quote_per_key(rows).drop("arrival").write.parquet(f"{folder}/facts")
    span = spark.read.parquet(f"{folder}/facts").agg(F.unix_micros(F.min("timestamp")), F.unix_micros(F.max("timestamp"))).first()
    folders = Folders(spark)
    folders.write_text(f"{folder}/{NOTE}", json.dumps({"folder": folder, "span": list(span)}))
    folders.rename(f"{folder}/{NOTE}", f"{staging}/{NOTE}")


def is_staged(wh: Warehouse, staging: str) -> bool:
    return NOTE in Folders(wh.spark).names(staging)


def write_data(wh: Warehouse, feed: Feed, staging: str, hook: Callable[[str], None]) -> None:
    """Write all that the staged batches' runs write, up to their finish; a redo leaves out the tables noted as written."""
    spark, folders = wh.spark, Folders(wh.spark)
    note = json.loads(folders.read_text(f"{staging}/{NOTE}"))
    written = f"{note['folder']}/{WRITTEN}"
    before = folders.names(written)
    batches = spark.read.parquet(f"{note['folder']}/batches")
    wh.append("run_events", R.start_events(batches))
    hook("run_start")

    def write(table: str, rows: Callable[[], DataFrame], arranged: bool = False) -> None:
        if table not in before:
            wh.append(table, rows(), arranged)
            hook(table)
            folders.write_text(f"{written}/{table}", "")

    rows = _gated(spark.read.parquet(f"{note['folder']}/records"), batches)
    write("raw_records", lambda: _new_raw_rows(wh, feed, rows, batches), arranged=True)
    write("coins", lambda: M.coin_changes_in_turn(wh.coins(), M.accepted(rows)))
    facts = spark.read.parquet(f"{note['folder']}/facts")
    span = None if note["span"][0] is None else ([feed.source], *map(utc_from_micros, note["span"]))
    write("market_data", lambda: _new_facts(wh, "market_data", facts, span))
    write("prices", lambda: _new_facts(wh, "prices", facts, span))


def _new_raw_rows(wh: Warehouse, feed: Feed, rows: DataFrame, batches: DataFrame) -> DataFrame:
    """The raw rows of the runs that have none yet."""
    first, last = map(utc_from_micros, batches.agg(F.unix_micros(F.min("started_at")), F.unix_micros(F.max("started_at"))).first())
    landed = wh.appended("raw_records", schemas.RAW_RECORDS, ([feed.source], first, last))
    fresh = rows if landed is None else rows.join(landed.select("run_id").distinct(), "run_id", "left_anti")
    return IG._raw_rows(fresh, F.col("started_at"), F.col("run_id"))


def _new_facts(wh: Warehouse, table: str, facts: DataFrame, span: tuple | None) -> DataFrame:
    """The facts whose key the table does not hold yet."""
    new = facts if span is None else M.anti_join_existing(facts, M.stored_keys_near(wh.facts(table, span=span), facts, span))
    id_col, *columns = schemas.STORED[table].names
    return new.select(ids.fact_row_id(table).alias(id_col), *columns, "run_id")


def close_runs(wh: Warehouse, feed: Feed, staging: str, finished: bool, clock: Callable, hook: Callable[[str], None]) -> None:
    """Finish the staged batches' runs, unless they are ``finished``, and store their marks if that is not done."""
    note = json.loads(Folders(wh.spark).read_text(f"{staging}/{NOTE}"))
    batches = wh.spark.read.parquet(f"{note['folder']}/batches")
    if not finished:
        wh.append("run_events", R.finish_events(batches, clock()))
        hook("run_finish")
    checkpoints = wh.table("etl_checkpoints")
    if checkpoints.join(batches, checkpoints["last_run_id"] == batches["run_id"], "left_semi").isEmpty():
        wh.append("etl_checkpoints", CP.advance_rows(checkpoints, batches.where("taken"), feed.source, clock()))
        hook("etl_checkpoints")


def has_finished(wh: Warehouse, staging: str) -> bool:
    """Whether the staged batches' runs have their finish events; one write holds them all."""
    note = json.loads(Folders(wh.spark).read_text(f"{staging}/{NOTE}"))
    events = wh.appended("run_events", schemas.RUN_EVENTS)
    if events is None:
        return False
    batches = wh.spark.read.parquet(f"{note['folder']}/batches")
    return not events.where(F.col("status") == R.SUCCESS).join(batches, "run_id", "left_semi").isEmpty()
