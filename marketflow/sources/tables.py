"""Stored tables: append-only Parquet datasets read through latest-state views.

Parquet tables reject ``MERGE``, ``UPDATE`` and ``DROP COLUMN``, so every change
is an appended row: new and renamed coins, run start and finish events,
checkpoint patches, facts and raw records.  A ``Warehouse`` may sit on top of
a read-only snapshot (``seed``) of the same tables; reads are the union of the
snapshot and what was appended since.

Every append is a piece of its own (see ``pieces``), so runs of several sources can
write at once.  ``merge_pieces`` turns the many small pieces that runs leave into
few files, while readers and runs go on.

Only one writer per source may run at a time: uniqueness of fact keys rests on
an anti-join followed by an append, which is not safe under concurrent writers
of the same source.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from marketflow import schemas
from marketflow.sources.pieces import Pieces

# How the appended part of each large table is partitioned: by source, then by
# the UTC day of its time column, so a run reads back only the days it touches.
PARTITIONING = {
    "market_data": ("source", "day"),
    "prices": ("source", "day"),
    "raw_records": ("source", "day"),
}
DAY_OF = {"market_data": "timestamp", "prices": "timestamp", "raw_records": "ingested_at"}
DAY = "day"
COMMIT = "_commit"


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """Read a Parquet dataset with a declared schema; None if the path does not exist."""
    reader = spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the session's shared checkpoint directory.

    Jobs that must stage data or keep their own tables write there, never to a
    machine-local temporary folder, so lost executors can be replaced.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        # A local session has one machine, so a folder of its own is shared by
        # every task; it becomes the session's checkpoint folder as well.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketflow-"))
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return f"{base.rstrip('/')}/marketflow/{purpose}-{uuid.uuid4().hex}"


class Warehouse:
    """The stored tables under ``root``, optionally layered over a snapshot at ``seed``."""

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed.rstrip("/") if seed else None
        self._pieces: dict[str, Pieces] = {}

    # ------------------------------------------------------------------ paths
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def pieces(self, name: str) -> Pieces:
        if name not in self._pieces:
            self._pieces[name] = Pieces(self.spark, self.path(name))
        return self._pieces[name]

    def _seed_part(self, name: str, schema: StructType) -> DataFrame | None:
        if not self.seed:
            return None
        return read_parquet(self.spark, f"{self.seed}/{name}.parquet", schema)

    def appended(self, name: str, schema: StructType, span: tuple | None = None) -> DataFrame | None:
        """Rows appended under ``root`` (with any extra columns they carry).

        With ``span`` = (sources, first, last) only the source and day folders
        in that range are read, so a run reads no more as history grows.
        """
        by_day = span is not None and name in DAY_OF
        fields = [*schema.fields, *([schemas.StructField(DAY, DateType(), True)] if by_day else [])]
        pieces = self.pieces(name).current()
        if not pieces:
            return None
        added = self._read(name, StructType(fields), pieces)
        if not by_day:
            return added
        sources, first, last = span
        # Filters on the two partition columns: other folders are never read, however wide the span.
        lo, hi = (F.lit(t.astimezone(timezone.utc).date().isoformat()).cast("date") for t in (first, last))
        return added.where(F.col("source").isin(*sources) & F.col(DAY).between(lo, hi)).drop(DAY)

    def _read(self, name: str, schema: StructType, pieces: list[str]) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.path(name))
        return reader.parquet(*pieces).select(*schema.names)

    def exists(self, name: str) -> bool:
        changes = ["run_events"] if name == "etl_runs" else []
        return any(self.pieces(n).current() for n in [name, *changes]) or self._seed_part(name, schemas.STORED[name]) is not None

    # ----------------------------------------------------------------- writes
    def append(self, name: str, df: DataFrame, arranged: bool = False) -> None:
        """Append rows to a table; one write per table per batch.

        ``arranged`` rows are written in the partitions that they are in.
        """
        self.pieces(name).add(self._writer(name, df.withColumn(COMMIT, F.lit(time.time_ns() // 1000)), arranged))

    def _writer(self, name: str, df: DataFrame, arranged: bool = False) -> DataFrameWriter:
        if name in DAY_OF:
            df = df.withColumn(DAY, utc_day(F.col(DAY_OF[name])))
        # Group rows by their folder before writing, so each source-day gets
        # a few files instead of one per task; adaptive execution splits a
        # hot folder into several tasks and merges small ones.
        parts = PARTITIONING.get(name, ())
        writer = (df if arranged else df.hint("rebalance", *parts)).write
        return writer.partitionBy(*parts) if parts else writer

    def merge_pieces(self, name: str) -> None:
        """Write all pieces of a table as one, with as many files as its size needs.

        Readers see the old pieces or the merged one, never both or neither.  What is
        appended meanwhile stays as it is, and a merge that is cut short changes nothing.
        Only one merge of a table may run at a time.
        """
        if name == "etl_runs":
            self.merge_pieces("run_events")
        pieces = self.pieces(name)
        old = pieces.current()
        if len(old) < 2:
            return
        schema = schemas.RUN_EVENTS if name == "run_events" else schemas.STORED[name]
        more = [COMMIT, *(["run_id"] if name in ("market_data", "prices") else [])]
        schema = StructType([*schema.fields, *(schemas.StructField(c, schemas.LONG, True) for c in more)])
        pieces.add(self._writer(name, self._read(name, schema, old)), replaces=old)

    def ensure_tables(self) -> list[str]:
        """Create every missing stored table, empty, with its declared schema; runs are stored as ``run_events``."""
        created = []
        for name, schema in [
            *((n, schemas.STORED[n]) for n in ("coins", "market_data", "prices", "etl_checkpoints")),
            ("run_events", schemas.RUN_EVENTS),
            ("raw_records", schemas.RAW_RECORDS),
        ]:
            if not self.exists("etl_runs" if name == "run_events" else name):
                self.append(name, self.spark.createDataFrame([], schema))
                created.append(name)
        return created

    # ------------------------------------------------------------------ reads
    def _layered(self, name: str, schema: StructType, keep: tuple[str, ...] = (),
                 span: tuple | None = None) -> DataFrame:
        """Snapshot rows and appended rows as one DataFrame.

        ``span`` = (sources, first, last) keeps only rows of those sources whose
        time lies in [first, last]; on the appended part it also selects the
        source and day partitions, so other folders are never listed or read.
        """
        cols = [f.name for f in schema.fields]
        extra_schema = StructType(
            schema.fields
            + [schemas.StructField(k, schemas.LONG, True) for k in keep]
            + [schemas.StructField(COMMIT, schemas.LONG, True)]
        )
        parts = []
        seed = self._seed_part(name, schema)
        if seed is not None:
            if span is not None:
                seed = seed.where(_in_span(name, span))
            parts.append(
                seed.select(*cols, *[F.lit(None).cast("bigint").alias(k) for k in keep],
                            F.lit(0).cast("bigint").alias(COMMIT))
            )
        added = self.appended(name, extra_schema, span)
        if added is not None:
            if span is not None:
                added = added.where(_in_span(name, span))
            parts.append(added.select(*cols, *keep, COMMIT))
        if not parts:
            return self.spark.createDataFrame([], extra_schema).select(*cols, *keep, COMMIT)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def table(self, name: str) -> DataFrame:
        """The current state of a stored table, with its declared columns."""
        if name == "coins":
            return self.coins()
        if name == "etl_runs":
            return self.etl_runs()
        return self._layered(name, schemas.STORED[name]).drop(COMMIT)

    def facts(self, name: str, span: tuple | None = None) -> DataFrame:
        """``market_data`` or ``prices`` rows, with the writing run's id (null for old rows).

        ``span`` = (sources, first, last) restricts them to those sources and
        quote times, pruning the appended part by partition.
        """
        return self._layered(name, schemas.STORED[name], keep=("run_id",), span=span).drop(COMMIT)

    def coins(self) -> DataFrame:
        """The coin dimension: the newest change row of each (source, symbol)."""
        rows = self._layered("coins", schemas.COINS)
        if not self.pieces("coins").current():
            return rows.drop(COMMIT)
        cols = [f.name for f in schemas.COINS.fields]
        latest = rows.groupBy("source", "symbol").agg(
            F.max_by(F.struct(*cols), F.struct(COMMIT, "updated_at")).alias("r")
        )
        return latest.select(*[F.col(f"r.{c}").alias(c) for c in cols])

    def etl_runs(self) -> DataFrame:
        """Runs as stored, with appended start and finish events folded in."""
        from marketflow.operators.runs import fold_run_events, run_events

        rows = self._layered("etl_runs", schemas.ETL_RUNS).drop(COMMIT)
        events = self.appended("run_events", schemas.RUN_EVENTS)
        if events is None:
            return rows
        touched = events.select("run_id").distinct()
        untouched = rows.join(touched, "run_id", "left_anti")
        replayed = run_events(rows.join(touched, "run_id", "left_semi"))
        return untouched.unionByName(fold_run_events(replayed.unionByName(events)))


def as_instant(t: datetime) -> Column:
    """A literal instant, exact for every year from 1 to 9999."""
    return F.timestamp_micros(F.lit((t - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)))


def _in_span(name: str, span: tuple) -> Column:
    sources, first, last = span
    t = F.col(DAY_OF[name])
    return F.col("source").isin(*sources) & t.between(as_instant(first), as_instant(last))


class Landing:
    """Landed feed tables (pages, catalog entries, tickers, CSV file versions) in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        df = read_parquet(self.spark, f"{self.root}/{name}.parquet", schemas.LANDED[name])
        if df is None:
            return self.spark.createDataFrame([], schemas.LANDED[name])
        return df


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored table back with its declared column types and every row."""
    df = read_parquet(spark, f"{folder.rstrip('/')}/{name}.parquet", schemas.STORED[name])
    if df is None:
        raise FileNotFoundError(f"no stored table {name} in {folder}")
    return df
