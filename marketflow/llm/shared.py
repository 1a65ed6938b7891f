"""Helpers for tables: intermediate results and schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from marketflow.sources.tables import scratch_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write df once and read it back: later steps start from files, not from its lineage.

    The files are in a new folder under ``spark.checkpoint.dir``, so a lost executor costs
    only the tasks it ran.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_columns(df: DataFrame, columns: str) -> StructType:
    """The schema of df with more columns behind its own, given as "name type, ..."."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])
