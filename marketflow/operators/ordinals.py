"""Arrival positions within a group, safe for very large groups.

``row_number()`` over a window partitioned by the group sorts each group in a
single task, so one poll holding a third of all rows would sit on one
executor.  Here the rows are range-partitioned on (group, order), the sampling
split Spark uses for a global sort, so a large group spreads over many slices.
A row's position is then the pair (slice, row number inside the slice): within
a group the pairs sort exactly as the order columns do and never repeat, and
each window holds one slice only.

Range bounds are sampled when the exchange runs, so the slice a row gets is
fixed within one job, not across jobs: stage the result before reading it
twice, as the ingest job does with every batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def slice_positions(df: DataFrame, group: Sequence[str], order: Sequence[str], slice_col: str = "slice",
                    pos_col: str = "pos", slices: int | None = None) -> DataFrame:
    """``df`` with int columns ``slice_col`` and ``pos_col`` ordering rows within each group.

    Rows tied on ``order`` get distinct pairs in an unspecified order, as with
    ``row_number``.  ``slices`` defaults to the session's shuffle partition
    count, so slices grow in number with the cluster.
    """
    group, order = list(group), list(order)
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *group, *order).withColumn(slice_col, F.spark_partition_id())
    in_slice = Window.partitionBy(*group, slice_col).orderBy(*order)
    return ranged.withColumn(pos_col, (F.row_number().over(in_slice) - 1).cast("int"))
