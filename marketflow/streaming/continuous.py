"""All feeds ingesting side by side until they are stopped.

Each feed is a stream of its own, so a feed that fails does not hold up the others.  It is
started again after a pause that doubles with each failure in a row, and resumes with the
micro-batch it failed in.  Errors are kept by source, for whoever watches the service.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketflow import schemas
from marketflow.operators import runs as R
from marketflow.plans import ingest as IG
from marketflow.sources.tables import Warehouse
from marketflow.streaming.ingest_stream import STREAM_FEEDS, start_stream

INTERVAL = "300 seconds"


@dataclass
class _Feed:
    query: StreamingQuery | None = None
    errors: list[str] = field(default_factory=list)
    in_a_row: int = 0
    next_start: float = 0.0


class ContinuousIngest:
    """Runs the feeds' streams over a landing folder into a store.

    ``interval`` is how often each feed looks for new input.  With ``once`` every feed ends when it has taken
    all input there is.  A feed that fails ``max_failures`` times in a row stays down.
    """

    def __init__(self, spark: SparkSession, wh: Warehouse, folder: str, sources: tuple[str, ...] = tuple(STREAM_FEEDS),
                 interval: str = INTERVAL, once: bool = False, max_failures: int = 5, pause: float = 10.0,
                 hook: Callable[[str], None] = IG._no_hook, clock: Callable = IG.utc_now):
        self._start = lambda source: start_stream(spark, wh, folder, source, once=once, interval=interval, hook=hook, clock=clock)
        self._once, self._max_failures, self._pause = once, max_failures, pause
        self._feeds = {source: _Feed() for source in sources}

    @property
    def errors(self) -> dict[str, list[str]]:
        """What went wrong so far, by source."""
        return {source: feed.errors for source, feed in self._feeds.items() if feed.errors}

    def look_after(self) -> bool:
        """Start feeds that are due and note those that have failed.  Returns whether any feed runs or will."""
        for source, feed in self._feeds.items():
            if feed.query and not feed.query.isActive:
                self._note_end(feed)
            if not feed.query and time.monotonic() >= feed.next_start:
                try:
                    feed.query = self._start(source)
                except Exception as exc:
                    self._note_failure(feed, str(exc))
        return any(feed.next_start < float("inf") for feed in self._feeds.values())

    def _note_end(self, feed: _Feed) -> None:
        error, progress, feed.query = feed.query.exception(), feed.query.lastProgress, None
        if error:
            if progress:  # it got somewhere since it was started
                feed.in_a_row = 0
            self._note_failure(feed, str(error))
        elif self._once:
            feed.next_start = float("inf")

    def _note_failure(self, feed: _Feed, error: str) -> None:
        feed.errors.append(error)
        feed.in_a_row += 1
        wait = self._pause * 2 ** (feed.in_a_row - 1)
        feed.next_start = float("inf") if feed.in_a_row >= self._max_failures else time.monotonic() + wait

    def run(self, until: Callable[[], bool] = lambda: False, every: float = 1.0) -> dict[str, list[str]]:
        """Keep the feeds going until ``until()`` holds or none is left, then stop them.  Returns their errors."""
        try:
            while self.look_after() and not until():
                time.sleep(every)
        finally:
            self.stop()
        return self.errors

    def stop(self) -> None:
        """Stop all feeds.  A run that is cut short is done again when its feed is next started."""
        for feed in self._feeds.values():
            if feed.query:
                feed.query.stop()
                feed.query = None


def batch_report(wh: Warehouse) -> DataFrame:
    """One row for each poll or file that streams have run, whatever it came to.

    Counts are summed over the runs of a batch that landed in parts.  mark is the source's high-water
    mark after the batch, from what it and the batches before it have set.
    """
    events = wh.appended("run_events", schemas.RUN_EVENTS)
    if events is None:  # no run has begun yet
        events = wh.spark.createDataFrame([], schemas.RUN_EVENTS)
    events = events.where("batch_id is not null and event = 'finish'")
    done = events.where(F.col("status") == R.SUCCESS).dropDuplicates(["run_id"])
    facts = wh.facts("market_data").where("run_id is not null").groupBy("run_id").agg(F.count("*").alias("appended"))
    batches = done.join(facts, "run_id", "left").groupBy(F.col("source_name").alias("source"), "batch_id").agg(
        F.max("started_at").alias("started_at"), F.sum("records_ingested").alias("ingested"),
        F.sum("records_normalized").alias("normalized"), F.coalesce(F.sum("appended"), F.lit(0)).alias("appended"),
        F.max("reached").alias("reached"),
    )
    # Files are taken in order of time, polls by number.  One row for each batch, so this order stays small.
    so_far = Window.partitionBy("source").orderBy(F.when(F.col("source") == "csv", F.col("started_at")), "batch_id")
    mark = F.max("reached").over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return batches.select("source", "batch_id", "started_at", "ingested", "normalized", "appended", mark.alias("mark"))
