"""Per-source checkpoints kept as change rows, and the incremental filter they drive.

Each patch is a row with a per-source increasing ``version``.  The current
state takes, for every field, the value of the newest row that set it, so a
progress-only patch never clears the success mark, and a rewind (a newer
version with an earlier mark) wins over a greater but older mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow import schemas
from marketflow.functions import ids
from marketflow.functions import json as J
from marketflow.functions.times import utc_from_micros
from marketflow.operators.normalize import as_timestamp

FIELDS = (
    "last_ingested_id",
    "last_ingested_timestamp",
    "last_successful_timestamp",
    "last_run_id",
    "checkpoint_data",
)
STATE_COLUMNS = ("source_name", "version", *FIELDS, "updated_at")


def lookup_checkpoints(changes: DataFrame) -> DataFrame:
    """One row per source: greatest version, each field from the newest row that set it."""
    return changes.groupBy("source_name").agg(
        F.max("version").alias("version"),
        *[
            F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("version"))).alias(f)
            for f in FIELDS
        ],
        F.max_by("updated_at", "version").alias("updated_at"),
    )


def marks(changes: DataFrame) -> DataFrame:
    """source_name and its current high-water mark (null when none was ever set)."""
    return lookup_checkpoints(changes).select(
        "source_name", F.col("last_successful_timestamp").alias("mark")
    )


def mark_of(changes: DataFrame, source: str):
    """The current mark of one source as a Python value (None when absent).

    A run resolves its mark once, to a literal, so later writes to the
    checkpoint table cannot change the meaning of a plan that is still lazy.
    """
    row = (
        changes.where(F.col("source_name") == source)
        .where(F.col("last_successful_timestamp").isNotNull())
        .agg(F.unix_micros(F.max_by("last_successful_timestamp", "version")).alias("m"))
        .first()
    )
    return None if row is None else utc_from_micros(row["m"])


def list_checkpoints(changes: DataFrame) -> DataFrame:
    """Every source's mark and last successful run id, by source name."""
    return (
        lookup_checkpoints(changes)
        .select("source_name", "last_successful_timestamp", "last_run_id")
        .orderBy("source_name")
    )


def is_new(event_ts: Column, mark: Column) -> Column:
    """The exclusive incremental rule: no mark, no usable time, or strictly after the mark."""
    return mark.isNull() | event_ts.isNull() | (event_ts > mark)


def filter_new_records(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Flag records that are new relative to their source's mark (``kept``).

    The marks table has one row per source, so Spark broadcasts it; the mark is
    fixed for the whole batch.
    """
    m = marks(changes).withColumnRenamed("source_name", "source")
    joined = records.join(m, "source", "left")
    return joined.withColumn("kept", is_new(F.col("event_ts"), F.col("mark")))


def decode_checkpoint_data(changes: DataFrame) -> DataFrame:
    """Checkpoint state JSON decoded: its sorted keys and its integer ``last_page``."""
    return changes.select(
        "patch_id",
        "source_name",
        J.state_keys(F.col("checkpoint_data")).alias("state_keys"),
        J.state_integer(F.col("checkpoint_data"), "last_page").alias("last_page"),
    )


def _change_row(spark: SparkSession, changes: DataFrame, source: str, now, values: dict) -> DataFrame:
    """A new change row for ``source`` one version above its current state."""
    state = lookup_checkpoints(changes.where(F.col("source_name") == source))
    seed = spark.range(1).select(F.lit(source).alias("source_name"))
    joined = seed.join(state.select("source_name", F.col("version").alias("_old")), "source_name", "left")
    version = F.coalesce(F.col("_old"), F.lit(0)) + 1
    row = joined.select(
        "source_name",
        version.alias("version"),
        F.col("_old"),
        *[
            (values[f] if f in values and values[f] is not None else F.lit(None)).cast(
                schemas.ETL_CHECKPOINTS[f].dataType
            ).alias(f)
            for f in FIELDS
        ],
        as_timestamp(now).alias("updated_at"),
    )
    return row.select(
        ids.long_id(F.lit("checkpoint"), F.col("source_name"), F.col("version"), F.col("updated_at")).alias(
            "patch_id"
        ),
        *[c for c in row.columns],
    )


def _finish(row: DataFrame) -> DataFrame:
    return row.select(*[f.name for f in schemas.ETL_CHECKPOINTS.fields])


def patch_row(spark: SparkSession, changes: DataFrame, source: str, now,
              last_ingested_id=None, last_ingested_timestamp=None, checkpoint_data=None) -> DataFrame:
    """The change row recording progress; the success mark and run id are left untouched."""
    values = {
        "last_ingested_id": None if last_ingested_id is None else F.lit(last_ingested_id),
        "last_ingested_timestamp": None
        if last_ingested_timestamp is None
        else as_timestamp(last_ingested_timestamp),
        "checkpoint_data": None if checkpoint_data is None else F.lit(checkpoint_data),
    }
    return _finish(_change_row(spark, changes, source, now, values))


def advance_row(spark: SparkSession, changes: DataFrame, runs: DataFrame, source: str, run_id: int,
                mark, now, last_ingested_id=None, checkpoint_data=None) -> DataFrame:
    """The change row storing a successful run's mark and id; empty when nothing changes.

    Nothing changes unless the run exists with status SUCCESS, nor when the
    source has no state yet and the mark is null.  A null mark keeps the old
    one; a non-null mark overwrites it even if earlier.
    """
    values = {
        "last_successful_timestamp": None if mark is None else as_timestamp(mark),
        "last_run_id": F.lit(run_id),
        "last_ingested_id": None if last_ingested_id is None else F.lit(last_ingested_id),
        "checkpoint_data": None if checkpoint_data is None else F.lit(checkpoint_data),
    }
    row = _change_row(spark, changes, source, now, values)
    ok = runs.where(F.upper(F.col("status")) == "SUCCESS").select(F.col("run_id").alias("last_run_id"))
    row = row.join(ok, "last_run_id", "left_semi")
    if mark is None:
        row = row.where(F.col("_old").isNotNull())
    return _finish(row)


def advance_rows(changes: DataFrame, batches: DataFrame, source: str, now) -> DataFrame:
    """The change rows that successful runs over ``batches`` store, one after the other.

    ``batches`` has run_id, place (their order), and the marks old_mark and reached.  As in
    ``advance_row``, a run without any mark changes nothing while the source has no state.
    """
    old = changes.where(F.col("source_name") == source).agg(F.max("version")).first()[0]
    rows = batches.withColumn("last_successful_timestamp", F.coalesce("reached", "old_mark"))
    if old is None:
        rows = rows.where(F.col("last_successful_timestamp").isNotNull())
    # One row for each batch, so this order stays small.
    nth = F.row_number().over(Window.partitionBy("source").orderBy("place"))
    rows = rows.select(
        F.col("source").alias("source_name"), (nth + F.lit(old or 0)).cast("bigint").alias("version"),
        "last_successful_timestamp", F.col("run_id").alias("last_run_id"), as_timestamp(now).alias("updated_at"),
        *[F.lit(None).cast(schemas.ETL_CHECKPOINTS[f].dataType).alias(f) for f in FIELDS if f not in ("last_successful_timestamp", "last_run_id")],
    )
    patch_id = ids.long_id(F.lit("checkpoint"), F.col("source_name"), F.col("version"), F.col("updated_at"))
    return _finish(rows.withColumn("patch_id", patch_id))


def rewind_row(spark: SparkSession, changes: DataFrame, source: str, mark, now) -> DataFrame:
    """The change row moving a source's mark back to ``mark``, other fields as they are."""
    state = lookup_checkpoints(changes.where(F.col("source_name") == source))
    row = _change_row(spark, changes, source, now, {"last_successful_timestamp": as_timestamp(mark)})
    carried = state.select(
        "source_name", *[F.col(f).alias(f"_{f}") for f in FIELDS if f != "last_successful_timestamp"]
    )
    row = row.join(carried, "source_name", "left")
    for f in FIELDS:
        if f != "last_successful_timestamp":
            row = row.withColumn(f, F.col(f"_{f}"))
    return _finish(row)


def state_after(changes: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Every source's state once ``new_rows`` are appended."""
    return lookup_checkpoints(changes.unionByName(new_rows)).select(*STATE_COLUMNS)
