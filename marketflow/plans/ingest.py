"""One incremental, replay-safe ingest run of one source, and a cycle over every source.

A run writes, in this order: its start event, the raw records, new and renamed
coins, market-data facts, price facts, its finish event and, on success, the
checkpoint with the new high-water mark.  There is no transaction across these
writes, so each one is made harmless to repeat:

* the normalized batch is materialized once into the run's staging folder
  before the first write, so later writes to the tables it reads cannot change
  what the run computes; a note beside it says that it is complete, with its mark
  and counts, and a redo of an unfinished run goes on from there;
* an append shows all its rows or none, so a redo lands the raw rows only if the run has none;
* coins are written only when new or renamed, facts only when their key is not
  stored, so a redo appends nothing twice;
* a run that already finished successfully is not redone; if its checkpoint
  is missing, it is written from the staged batch.

The staging folder is deleted once the checkpoint is written.  Only counts and marks
reach the driver.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow import schemas
from marketflow.functions import ids
from marketflow.functions.times import utc_from_micros
from marketflow.operators import checkpoints as CP
from marketflow.operators import merge as M
from marketflow.operators import runs as R
from marketflow.operators.normalize import as_timestamp
from marketflow.plans.feeds import DEFAULT_FEEDS, FILE_GATE, RECORD_GATE, Feed
from marketflow.sources.pieces import Folders
from marketflow.sources.tables import Warehouse

RECORD_KEY = list(schemas.RECORD_KEY)


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def to_utc(value) -> datetime:
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def run_id_for(source: str, batch_ts: datetime, label: str = "") -> int:
    """A deterministic 60-bit run id, so a redone batch keeps its run."""
    us = (to_utc(batch_ts) - _EPOCH) // timedelta(microseconds=1)
    text = f"run\x01{source}\x01{us}\x01{label}"
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:15], 16)


_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class RunResult:
    source: str
    run_id: int
    status: str
    ingested: int
    normalized: int
    error: str | None
    old_mark: datetime | None
    new_mark: datetime | None


@dataclass(frozen=True)
class Earlier:
    """What earlier runs over a part of the same batch left: the mark it is held against, and their raw rows."""

    mark: datetime | None
    landed: DataFrame


def _no_hook(step: str) -> None:
    return None


def _run_state(wh: Warehouse, run_id: int) -> tuple[str | None, int, int]:
    runs = wh.etl_runs().where(F.col("run_id") == run_id)
    row = runs.select("status", "records_ingested", "records_normalized").first()
    if row is None:
        return None, 0, 0
    return (row["status"] or "").upper(), row["records_ingested"] or 0, row["records_normalized"] or 0


@dataclass(frozen=True)
class Staged:
    """A run's batch in its staging folder: what was read, and what it comes to.

    ``old_mark`` and ``reached`` are the mark the batch was held against and the one it sets, in
    microseconds.  ``span`` (sources, first and last quote time of the valid records) is what
    ``merge.batch_span`` gives for the fact writes.
    """

    old_mark: int | None
    files: int | None
    ingested: int
    normalized: int
    reached: int | None
    span: tuple | None


def _stage(wh: Warehouse, feed: Feed, tables, batch: datetime, old_mark, earlier: Earlier | None, staging: str) -> Staged:
    """Read, normalize and write the batch; then note in one file that it is complete."""
    built = feed.records(tables, old_mark, batch)
    if feed.gate == FILE_GATE and not built.files:
        return Staged(_micros(old_mark), 0, 0, 0, None, None)
    records = built.records
    if feed.gate == RECORD_GATE:
        mark_col = F.lit(None).cast("timestamp") if old_mark is None else as_timestamp(old_mark)
        records = records.where(CP.is_new(F.col("event_ts"), mark_col))
    if earlier:
        records = records.join(earlier.landed.select(*RECORD_KEY).distinct(), RECORD_KEY, "left_anti")
    records.write.mode("overwrite").parquet(f"{staging}/rows")

    valid = F.col("reject_reason").isNull() & F.col("price_usd").isNotNull()
    row = wh.spark.read.parquet(f"{staging}/rows").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(valid).alias("v"),
        F.unix_micros(F.max(F.when(valid & ~F.col("stamped"), F.col("event_ts")))).alias("newest"),
        F.unix_micros(F.min(F.when(valid, F.col("timestamp")))).alias("lo"),
        F.unix_micros(F.max(F.when(valid, F.col("timestamp")))).alias("hi"),
        F.collect_set(F.when(valid, F.col("source"))).alias("sources"),
    ).first()
    span = None if row["lo"] is None else (sorted(row["sources"]), row["lo"], row["hi"])
    reached = _micros(batch) if feed.gate == FILE_GATE else row["newest"]
    staged = Staged(_micros(old_mark), built.files, row["n"], row["v"], reached, span)
    folders = Folders(wh.spark)
    folders.write_text(f"{staging}/_complete.json", json.dumps(asdict(staged)))
    folders.rename(f"{staging}/_complete.json", f"{staging}/complete.json")
    return staged


def _staged_before(wh: Warehouse, staging: str) -> Staged | None:
    """What an interrupted run staged, if it got that far."""
    folders = Folders(wh.spark)
    if "complete.json" not in folders.names(staging):
        return None
    return Staged(**json.loads(folders.read_text(f"{staging}/complete.json")))


def _micros(t: datetime | None) -> int | None:
    return None if t is None else (to_utc(t) - _EPOCH) // timedelta(microseconds=1)


def _raw_rows(staged: DataFrame, batch: datetime, rid: int) -> DataFrame:
    """The batch as raw records.  Ids rise in order of arrival, by ranges, so no task sorts them all."""
    ordered = staged.repartitionByRange("arrival").sortWithinPartitions("arrival")
    return ordered.select(
        F.monotonically_increasing_id().alias("raw_id"), F.lit(rid).cast("bigint").alias("run_id"),
        "source", "batch_id", "page", F.col("pos").cast("int").alias("pos"), "response_id", "source_id",
        "raw_data", as_timestamp(batch).alias("ingested_at"),
    )


def _write_facts(wh: Warehouse, valid: DataFrame, batch_ts, run_id: int, hook, span) -> None:
    for table, id_col, with_change in (("market_data", "quote_id", True), ("prices", "price_id", False)):
        if span is None:
            # No valid record, so nothing can collide and nothing is appended.
            near = valid.select(*M.KEY).limit(0)
        else:
            # Only the stored facts of the batch's sources and days can collide with it.
            near = M.stored_keys_near(wh.facts(table, span=span), valid, span)
        fresh = M.new_facts(valid, near, batch_ts, with_change=with_change)
        key_id = ids.fact_row_id(table)
        cols = [f.name for f in schemas.STORED[table].fields]
        wh.append(
            table,
            fresh.withColumn(id_col, key_id).select(*cols, F.lit(run_id).cast("bigint").alias("run_id")),
        )
        hook(table)


def ingest_source(wh: Warehouse, tables, feed: Feed, batch_ts, *, run_id: int | None = None,
                  clock: Callable[[], datetime] = utc_now, batch_id: int | None = None,
                  earlier: Earlier | None = None, hook: Callable[[str], None] = _no_hook) -> RunResult:
    """Run ``feed`` once over ``tables`` (a landing folder or a micro-batch) into ``wh``.

    ``batch_ts`` is the run's clock: stamped records, created_at and the run's
    start time all take it.  ``batch_id`` is kept with the run if it takes a single poll or
    file.  ``hook(step)`` is called after every write.  A failure closes the run FAILED with
    counts 0 and 0 and the error message; earlier writes stay, and the mark does not move.
    With ``earlier`` the batch has grown since it was last run: its new records are held
    against the mark given there, and those landed before are left alone.
    """
    spark = wh.spark
    batch = to_utc(batch_ts)
    rid = run_id if run_id is not None else run_id_for(feed.source, batch)
    status = _run_state(wh, rid)[0]
    staging = wh.path(f"_staging/run={rid}")
    checkpoints = wh.table("etl_checkpoints")
    staged = _staged_before(wh, staging)
    if status == R.SUCCESS:
        return _complete_checkpoint(wh, feed, rid, staged, checkpoints, clock, hook)
    wh.append("run_events", R.start_event(spark, rid, feed.source, batch, batch_id))
    hook("run_start")
    old_mark = None
    try:
        current = CP.mark_of(checkpoints, feed.source)
        old_mark = earlier.mark if earlier else current
        own = staged is None
        staged = staged or _stage(wh, feed, tables, batch, old_mark, earlier, staging)
        old_mark = utc_from_micros(staged.old_mark)
        if staged.files == 0:
            _finish(wh, rid, feed, batch, clock, R.SUCCESS, 0, 0, batch_id=batch_id)
            hook("run_finish")
            return RunResult(feed.source, rid, R.SUCCESS, 0, 0, None, old_mark, old_mark)
        rows = spark.read.parquet(f"{staging}/rows")

        # A redo finds the run's earlier raw rows in its own source and ingest-day folder.
        landed = wh.appended("raw_records", schemas.RAW_RECORDS, ([feed.source], batch, batch))
        if landed is None or landed.where(F.col("run_id") == rid).isEmpty():
            wh.append("raw_records", _raw_rows(rows, batch, rid), arranged=True)
        hook("raw_records")

        names = M.last_name_per_coin(M.accepted(rows))
        wh.append("coins", M.coin_changes(wh.coins(), names, batch))
        hook("coins")

        span = staged.span and (staged.span[0], *map(utc_from_micros, staged.span[1:]))
        _write_facts(wh, M.priced(rows), batch, rid, hook, span)

        reached = utc_from_micros(staged.reached)
        new_mark = reached or old_mark
        if earlier and current is not None:
            new_mark = max(current, new_mark or current)
        _finish(wh, rid, feed, batch, clock, R.SUCCESS, staged.ingested, staged.normalized, batch_id=batch_id, reached=reached)
        hook("run_finish")
        _advance(wh, feed, rid, new_mark, checkpoints, clock)
        hook("etl_checkpoints")
        if own:
            Folders(spark).remove(staging)
        return RunResult(feed.source, rid, R.SUCCESS, staged.ingested, staged.normalized, None, old_mark, new_mark)
    except Crash:
        raise
    except Exception as exc:  # the run is recorded as failed and the cycle goes on
        message = f"{type(exc).__name__}: {exc}"
        _finish(wh, rid, feed, batch, clock, R.FAILED, 0, 0, message, batch_id)
        return RunResult(feed.source, rid, R.FAILED, 0, 0, message, old_mark, old_mark)


class Crash(Exception):
    """Raised from a hook to stop a run the way a lost driver would: nothing more is written."""


def _finish(wh, rid, feed, batch, clock, status, n, v, error=None, batch_id=None, reached=None) -> None:
    event = R.finish_event(wh.spark, rid, feed.source, batch, clock(), status, n, v, error, batch_id, reached)
    wh.append("run_events", event)


def _advance(wh: Warehouse, feed: Feed, rid: int, new_mark, checkpoints: DataFrame, clock) -> None:
    ok_run = wh.spark.range(1).select(
        F.lit(rid).cast("bigint").alias("run_id"), F.lit(R.SUCCESS).alias("status")
    )
    row = CP.advance_row(wh.spark, checkpoints, ok_run, feed.source, rid, new_mark, clock())
    wh.append("etl_checkpoints", row)


def _complete_checkpoint(wh, feed, rid, staged: Staged | None, checkpoints, clock, hook) -> RunResult:
    """A redo of a run that already succeeded: write its checkpoint if that write was lost."""
    old_mark = CP.mark_of(checkpoints.where(~F.col("last_run_id").eqNullSafe(rid)), feed.source)
    _, n, v = _run_state(wh, rid)
    own = checkpoints.where(F.col("last_run_id") == rid)
    if staged is None:  # its checkpoint is written, or it found nothing to read and so moved no mark
        return RunResult(feed.source, rid, R.SUCCESS, n, v, None, old_mark, CP.mark_of(own, feed.source) or old_mark)
    reached = utc_from_micros(staged.reached)
    new_mark = reached or old_mark
    if old_mark and staged.old_mark != _micros(old_mark):  # later batches ran before the rest of this one landed
        new_mark = max(new_mark, old_mark)
    if own.isEmpty():
        _advance(wh, feed, rid, new_mark, checkpoints, clock)
        hook("etl_checkpoints")
    return RunResult(feed.source, rid, R.SUCCESS, n, v, None, old_mark, new_mark)


def appended_facts(wh: Warehouse, run_id: int, table: str = "market_data") -> DataFrame:
    """The facts one run appended, in the stored column order of an ingest result."""
    cols = list(schemas.FACT_COLUMNS)
    if table == "prices":
        cols.remove("price_change_24h")
    return wh.facts(table).where(F.col("run_id") == run_id).select(*cols)


def ingest_all(wh: Warehouse, tables, batch_ts, feeds: tuple[Feed, ...] = DEFAULT_FEEDS,
               clock: Callable[[], datetime] = utc_now) -> list[RunResult]:
    """Run every feed once, in turn, each over the tables as the one before left them.

    A failing source is reported with counts 0 and 0 and its error; the later
    sources still run.
    """
    return [ingest_source(wh, tables, feed, batch_ts, clock=clock) for feed in feeds]


def results_frame(spark, results: list[RunResult]) -> DataFrame:
    """Per-source counts and errors of a cycle as a DataFrame."""
    return spark.createDataFrame(
        [(r.source, r.ingested, r.normalized, r.error) for r in results],
        "source string, ingested bigint, normalized bigint, error string",
    )


def rewind_and_replay(wh: Warehouse, tables, feed: Feed, rewind_to, batch_ts,
                      clock: Callable[[], datetime] = utc_now) -> RunResult:
    """Move ``feed``'s mark back to ``rewind_to`` and ingest again.

    Timestamped records whose key is already stored add nothing; records
    without event time and CSV rows add new facts stamped at ``batch_ts``.
    The replay is a new run and lands its records again as new raw rows.
    """
    row = CP.rewind_row(wh.spark, wh.table("etl_checkpoints"), feed.source, rewind_to, clock())
    wh.append("etl_checkpoints", row)
    return ingest_source(wh, tables, feed, batch_ts, run_id=run_id_for(feed.source, to_utc(batch_ts), "replay"),
                         clock=clock)
