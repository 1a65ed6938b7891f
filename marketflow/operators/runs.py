"""Run tracking: a ledger of start and finish events, and the reports read from it.

A run is opened with a start event and closed with a finish event one version
later.  The current state of each run is a single aggregate over its events,
so events may arrive in any order and repeated identical events change
nothing.  The reports (statistics, last run, newest runs, health verdict) are
aggregates and top-k queries; none brings run rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketflow import schemas
from marketflow import schemas
from marketflow.functions.times import iso_text
from marketflow.operators.normalize import as_timestamp

RUNNING, SUCCESS, FAILED = "RUNNING", "SUCCESS", "FAILED"
RESTART_MESSAGE = "Interrupted due to restart"
MAX_RECENT = 100


def _status_is(value: str) -> Column:
    return F.upper(F.col("status")) == value


def run_events(runs: DataFrame) -> DataFrame:
    """Start and finish events equivalent to stored run rows.

    Every row gives a start event (version 0) carrying its source, start time
    and stored counts; a row with ``completed_at`` also gives a finish event
    (version 1) with its status, completion time, counts and message.
    """
    start = runs.select(
        "run_id", F.lit(0).cast("bigint").alias("version"), F.lit("start").alias("event"),
        "source_name", F.lit(None).cast("string").alias("status"), "started_at",
        F.lit(None).cast("timestamp").alias("completed_at"), "records_ingested",
        "records_normalized", F.lit(None).cast("string").alias("error_message"), *_batch(),
    )
    finish = runs.where(F.col("completed_at").isNotNull()).select(
        "run_id", F.lit(1).cast("bigint").alias("version"), F.lit("finish").alias("event"),
        "source_name", "status", "started_at", "completed_at", "records_ingested",
        "records_normalized", "error_message", *_batch(),
    )
    return start.unionByName(finish)


def _batch(batch_id: int | None = None, reached=None) -> tuple[Column, Column]:
    reached = F.lit(None).cast("timestamp") if reached is None else as_timestamp(reached)
    return F.lit(batch_id).cast("bigint").alias("batch_id"), reached.alias("reached")


def fold_run_events(events: DataFrame) -> DataFrame:
    """The current row of every run from its events, in one aggregate per run id.

    Source and start time come from the start event.  With a finish event the
    status, completion time and message come from the newest one, and the
    counts too if it succeeded or was swept while open (else 0 and 0); without one the run is RUNNING
    with its counts as stored.
    """
    is_start = F.col("event") == "start"
    is_finish = F.col("event").isin("finish", "sweep")
    agg = events.groupBy("run_id").agg(
        F.min_by(
            F.struct("source_name", "started_at", "records_ingested", "records_normalized"),
            F.when(is_start, F.col("version")),
        ).alias("s"),
        F.max_by(
            F.struct("status", "completed_at", "records_ingested", "records_normalized", "error_message", "event"),
            F.when(is_finish, F.struct("version", "completed_at", "status")),
        ).alias("f"),
    )
    finished = F.col("f").isNotNull()
    counted = (F.upper(F.trim(F.col("f.status"))) == SUCCESS) | (F.col("f.event") == "sweep")

    def count(name: str) -> Column:
        return (
            F.when(~finished, F.col(f"s.{name}"))
            .when(counted, F.col(f"f.{name}"))
            .otherwise(F.lit(0))
            .cast("bigint")
        )

    return agg.select(
        "run_id",
        F.col("s.source_name").alias("source_name"),
        F.when(finished, F.col("f.status")).otherwise(F.lit(RUNNING)).alias("status"),
        F.col("s.started_at").alias("started_at"),
        F.col("f.completed_at").alias("completed_at"),
        count("records_ingested").alias("records_ingested"),
        count("records_normalized").alias("records_normalized"),
        F.col("f.error_message").alias("error_message"),
        F.lit(None).cast("string").alias("run_metadata"),
    )


def start_event(spark, run_id: int, source: str, started_at, batch_id: int | None = None) -> DataFrame:
    """The event opening a run: RUNNING, counts 0 and 0."""
    return spark.range(1).select(
        F.lit(run_id).cast("bigint").alias("run_id"), F.lit(0).cast("bigint").alias("version"),
        F.lit("start").alias("event"), F.lit(source).alias("source_name"),
        F.lit(RUNNING).alias("status"), as_timestamp(started_at).alias("started_at"),
        F.lit(None).cast("timestamp").alias("completed_at"),
        F.lit(0).cast("bigint").alias("records_ingested"),
        F.lit(0).cast("bigint").alias("records_normalized"),
        F.lit(None).cast("string").alias("error_message"), *_batch(batch_id),
    )


def finish_event(spark, run_id: int, source: str, started_at, completed_at, status: str,
                 ingested: int = 0, normalized: int = 0, error: str | None = None,
                 batch_id: int | None = None, reached=None) -> DataFrame:
    """The event closing a run: SUCCESS with its counts, or FAILED with 0 and 0 and a message.

    ``reached`` is the mark that the run's own records set.
    """
    if status != SUCCESS:
        ingested, normalized = 0, 0
    return spark.range(1).select(
        F.lit(run_id).cast("bigint").alias("run_id"), F.lit(1).cast("bigint").alias("version"),
        F.lit("finish").alias("event"), F.lit(source).alias("source_name"),
        F.lit(status).alias("status"), as_timestamp(started_at).alias("started_at"),
        as_timestamp(completed_at).alias("completed_at"),
        F.lit(ingested).cast("bigint").alias("records_ingested"),
        F.lit(normalized).cast("bigint").alias("records_normalized"),
        F.lit(error).cast("string").alias("error_message"), *_batch(batch_id, reached),
    )


def start_events(batches: DataFrame) -> DataFrame:
    """The events opening the runs of many batches (source, run_id, batch_id, started_at)."""
    none = {c: F.lit(None) for c in ("completed_at", "error_message", "reached")}
    return _events(batches, 0, "start", RUNNING, none | {"records_ingested": F.lit(0), "records_normalized": F.lit(0)})


def finish_events(batches: DataFrame, completed_at) -> DataFrame:
    """The events closing the successful runs of many batches, with their counts and what they reached."""
    return _events(batches, 1, "finish", SUCCESS, {
        "completed_at": as_timestamp(completed_at), "error_message": F.lit(None),
        "records_ingested": F.col("ingested"), "records_normalized": F.col("normalized"),
    })


def _events(batches: DataFrame, version: int, event: str, status: str, values: dict[str, Column]) -> DataFrame:
    values = {"version": F.lit(version), "event": F.lit(event), "status": F.lit(status), "source_name": F.col("source"), **values}
    return batches.select(*[values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in schemas.RUN_EVENTS.fields])


def _open(started_before=None) -> Column:
    cond = (F.upper(F.trim(F.col("status"))) == RUNNING) & F.col("completed_at").isNull()
    if started_before is not None:
        cond = cond & (F.col("started_at") < as_timestamp(started_before))
    return cond


def fail_interrupted_runs(runs: DataFrame, now, started_before=None) -> DataFrame:
    """Every run, with each open one marked FAILED, completed ``now``, with the restart message.

    Open means status RUNNING (case and edge white space ignored) with no
    completion time, and started before ``started_before`` when given.  Counts
    stay as they are.  A second sweep changes nothing.
    """
    is_open = _open(started_before)
    ts = as_timestamp(now)
    return runs.select(
        "run_id",
        "source_name",
        F.when(is_open, F.lit(FAILED)).otherwise(F.col("status")).alias("status"),
        "started_at",
        F.when(is_open, ts).otherwise(F.col("completed_at")).alias("completed_at"),
        "records_ingested",
        "records_normalized",
        F.when(is_open, F.lit(RESTART_MESSAGE)).otherwise(F.col("error_message")).alias("error_message"),
        "run_metadata",
    )


def interrupted_finish_events(runs: DataFrame, now, started_before=None) -> DataFrame:
    """Finish events that store the sweep: one per open run."""
    return runs.where(_open(started_before)).select(
        "run_id", F.lit(1).cast("bigint").alias("version"), F.lit("sweep").alias("event"),
        "source_name", F.lit(FAILED).alias("status"), "started_at",
        as_timestamp(now).alias("completed_at"), "records_ingested", "records_normalized",
        F.lit(RESTART_MESSAGE).alias("error_message"), *_batch(),
    )


def for_source(runs: DataFrame, source: str | None) -> DataFrame:
    """Runs of one source (the argument lower-cased); no filter when None or empty."""
    if not source:
        return runs
    return runs.where(F.col("source_name") == source.lower())


def run_stats(runs: DataFrame, source: str | None = None) -> DataFrame:
    """total, successful and failed runs; other statuses count in the total only."""
    return for_source(runs, source).agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(_status_is(SUCCESS)).cast("bigint").alias("successful_runs"),
        F.count_if(_status_is(FAILED)).cast("bigint").alias("failed_runs"),
    )


def _report_columns() -> list:
    return [
        F.col("run_id").alias("id"),
        F.col("source_name").alias("source"),
        F.lower(F.col("status")).alias("status"),
        iso_text(F.col("started_at")).alias("started_at"),
        iso_text(F.col("completed_at")).alias("completed_at"),
        "records_ingested",
        "records_normalized",
        "error_message",
    ]


def project_runs(runs: DataFrame) -> DataFrame:
    """Runs shaped for reports: renamed fields, lower-case status, times as ISO text."""
    return runs.select(*_report_columns())


def _newest() -> tuple[Column, Column]:
    return (F.col("started_at").desc(), F.col("run_id").desc())


def _check_limit(limit: int) -> None:
    if not isinstance(limit, int) or isinstance(limit, bool) or not 1 <= limit <= MAX_RECENT:
        raise ValueError(f"limit must be an integer from 1 to {MAX_RECENT}")


def _rank_window():
    from pyspark.sql import Window

    # Ranks a result already cut to at most MAX_RECENT rows, so one task is enough.
    return Window.orderBy(*_newest())


def last_run(runs: DataFrame, source: str | None = None) -> DataFrame:
    """The most recently started run (ties: greater run id), or no row."""
    return project_runs(for_source(runs, source).orderBy(*_newest()).limit(1))


def recent_runs(runs: DataFrame, source: str | None = None, limit: int = 10) -> DataFrame:
    """The newest ``limit`` runs, newest first, with their 1-based rank."""
    _check_limit(limit)
    top = for_source(runs, source).orderBy(*_newest()).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(_rank_window()).cast("int"))
    return ranked.select("rank", *_report_columns())


def latest_failure(runs: DataFrame) -> DataFrame:
    """The newest failed run and its message, kept exactly as stored."""
    return (
        runs.where(_status_is(FAILED))
        .orderBy(*_newest())
        .limit(1)
        .select("run_id", "source_name", "status", "error_message")
    )


def count_open_runs(runs: DataFrame) -> DataFrame:
    """How many runs are still RUNNING and never completed."""
    still_open = _status_is(RUNNING) & F.col("completed_at").isNull()
    return runs.agg(F.count_if(still_open).cast("bigint").alias("open_runs"))


def filter_runs(runs: DataFrame, status: str | None = None, unfinished: bool | None = None,
                with_error: bool | None = None) -> DataFrame:
    """Runs by status (case-insensitive), by having no completion time, or by carrying a message."""
    out = runs
    if status:
        out = out.where(F.upper(F.col("status")) == status.upper())
    if unfinished:
        out = out.where(F.col("completed_at").isNull())
    if with_error:
        out = out.where(F.col("error_message").isNotNull())
    return out.select("run_id", "source_name", "status", "completed_at", "error_message")


def latest_run_per_source(runs: DataFrame, lookback: int | None = 3) -> DataFrame:
    """Among the ``lookback`` newest runs (all when None), the newest of each source."""
    window = runs if lookback is None else runs.orderBy(*_newest()).limit(lookback)
    cols = ["run_id", "status", "started_at", "completed_at", "records_ingested", "records_normalized"]
    latest = window.groupBy("source_name").agg(
        F.max_by(F.struct(*cols), F.struct("started_at", "run_id")).alias("r")
    )
    return latest.select(
        F.col("source_name").alias("source"),
        F.col("r.run_id").alias("run_id"),
        F.lower(F.col("r.status")).alias("status"),
        *[F.col(f"r.{c}").alias(c) for c in cols[2:]],
    )


def ingest_health(runs: DataFrame | None, lookback: int | None = 3) -> DataFrame:
    """The overall verdict: pending, healthy, degraded, or pending_migrations without a runs table.

    One aggregate over the runs and their newest-per-source rows, tagged and
    unioned, so no join of single-row results is needed.
    """
    if runs is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.getActiveSession()
        return spark.range(1).select(
            F.lit("pending_migrations").alias("status"),
            F.lit(0).cast("bigint").alias("sources"),
            F.lit(0).cast("bigint").alias("total_runs"),
        )
    latest = latest_run_per_source(runs, lookback).select(
        F.lit("latest").alias("tag"), F.col("status").alias("s")
    )
    every = runs.select(F.lit("run").alias("tag"), F.lit(None).cast("string").alias("s"))
    agg = every.unionByName(latest).agg(
        F.count_if(F.col("tag") == "run").cast("bigint").alias("total_runs"),
        F.count_if(F.col("tag") == "latest").cast("bigint").alias("sources"),
        F.count_if((F.col("tag") == "latest") & ~F.col("s").eqNullSafe(F.lit("success"))).alias("bad"),
    )
    status = (
        F.when(F.col("total_runs") == 0, F.lit("pending"))
        .when(F.col("bad") == 0, F.lit("healthy"))
        .otherwise(F.lit("degraded"))
    )
    return agg.select(status.alias("status"), "sources", "total_runs")


def run_report(runs: DataFrame, source: str | None = None, limit: int = 10) -> DataFrame:
    """Statistics, the last run and the newest run ids in one row.

    The matching runs, their top-1 and their top-``limit`` are tagged and
    unioned, then reduced by one aggregate.
    """
    _check_limit(limit)
    matching = for_source(runs, source)
    top = matching.orderBy(*_newest()).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(_rank_window()))
    rows = matching.select(F.lit("run").alias("tag"), "status", F.lit(None).cast("bigint").alias("id"),
                           F.lit(None).cast("int").alias("rank"))
    recent = ranked.select(F.lit("recent").alias("tag"), "status", F.col("run_id").alias("id"),
                           F.col("rank").cast("int").alias("rank"))
    u = rows.unionByName(recent)
    is_run = F.col("tag") == "run"
    is_recent = F.col("tag") == "recent"
    first = is_recent & (F.col("rank") == 1)
    agg = u.agg(
        F.count_if(is_run).cast("bigint").alias("total_runs"),
        F.count_if(is_run & _status_is(SUCCESS)).cast("bigint").alias("successful_runs"),
        F.count_if(is_run & _status_is(FAILED)).cast("bigint").alias("failed_runs"),
        F.max(F.when(first, F.col("id"))).alias("last_run_id"),
        F.max(F.when(first, F.lower(F.col("status")))).alias("last_status"),
        F.array_sort(F.collect_list(F.when(is_recent, F.struct("rank", "id")))).alias("_recent"),
    )
    return agg.select(
        "total_runs", "successful_runs", "failed_runs", "last_run_id", "last_status",
        F.transform("_recent", lambda x: x["id"]).alias("recent_ids"),
    )


def empty_runs(spark) -> DataFrame:
    return spark.createDataFrame([], schemas.ETL_RUNS)


def raw_records_by_run(records: DataFrame, runs: DataFrame, run: int | None = None) -> DataFrame:
    """Raw records with their run's status and ``landed_before``; of one run, or of all.

    A record has landed before if another run holds the same one in a row
    stored earlier.  A record is landed a few times at most, so each window is small.
    """
    same = Window.partitionBy("source", "batch_id", "page", "pos", "response_id").orderBy("ingested_at", "raw_id")
    before = same.rowsBetween(Window.unboundedPreceding, -1)
    other = (F.min("run_id").over(before) != F.col("run_id")) | (F.max("run_id").over(before) != F.col("run_id"))
    marked = records.withColumn("landed_before", F.coalesce(other, F.lit(False)))
    if run is not None:
        marked = marked.where(F.col("run_id") == run)
    status = runs.groupBy("run_id").agg(F.lower(F.max("status")).alias("status"))
    return marked.join(status, "run_id", "left").select(
        "raw_id", "run_id", "source", "batch_id", "page", "pos", "response_id", "source_id", "raw_data", "ingested_at", "status", "landed_before"
    )


def source_outages(runs: DataFrame) -> DataFrame:
    """Unbroken series of failed runs of each source, with what came before and after.

    Open runs are passed over.  The log has one row for each run of a whole batch, so a source's
    runs are few enough to be put in order by one task.
    """
    done = runs.where(_status_is(SUCCESS) | _status_is(FAILED)).withColumn("ok", _status_is(SUCCESS))
    in_order = Window.partitionBy("source_name").orderBy("started_at", "run_id")
    since = done.withColumn("successes", F.count_if("ok").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    failed = F.when(~F.col("ok"), F.struct("started_at", "run_id"))
    series = since.groupBy("source_name", "successes").agg(
        F.min_by(F.struct("run_id", "started_at", "error_message"), failed).alias("first"), F.count_if(~F.col("ok")).alias("failed_runs"),
        F.max(F.when(F.col("ok"), F.col("started_at"))).alias("last_success_at"),
    )
    ended = F.lead("last_success_at").over(Window.partitionBy("source_name").orderBy("successes"))
    return series.withColumn("ended_at", ended).where("failed_runs > 0").select(
        F.col("source_name").alias("source"), F.col("first.run_id").alias("first_run_id"), "first.started_at", "failed_runs",
        F.col("first.error_message").alias("first_error"), "last_success_at", "ended_at",
    )
