"""Which fields and JSON types each feed has sent, and when.

JSON records have fields at any depth, so each task reads them one by one and keeps only
counts: a few rows for each source, path and type leave it.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TYPES = {type(None): "null", bool: "boolean", int: "number", float: "number", str: "string", list: "array"}
UNREADABLE = ("", "unreadable")


class _Object(tuple):
    """The fields of a JSON object, with repeated names."""


def _not_json(name: str):
    raise ValueError(f"{name} is not JSON")


def fields(text: str | None) -> set[tuple[str, str]]:
    """(path, type) of every field in a JSON object, also inside other objects; arrays are not opened."""
    try:
        record = json.loads(text or "", object_pairs_hook=_Object, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return {UNREADABLE}
    if not isinstance(record, _Object):
        return {UNREADABLE}
    found, open_objects = set(), [("", record)]
    while open_objects:
        prefix, pairs = open_objects.pop()
        for name, value in pairs:
            inside = isinstance(value, _Object)
            found.add((prefix + name, "object" if inside else TYPES[type(value)]))
            if inside:
                open_objects.append((f"{prefix}{name}.", value))
    return found


def feed_schemas(records: DataFrame) -> DataFrame:
    """One row for each source, path and type in raw records: how many have it, their share, first and last time.

    raw_data that is no JSON object counts under the empty path as unreadable.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, list] = {}
        for batch in batches:
            for source, text, at in zip(*(batch.column(c).to_pylist() for c in ("source", "raw_data", "at"))):
                for path, kind in [*fields(text), (None, None)]:  # the last counts all records
                    entry = counts.setdefault((source, path, kind), [0, at, at])
                    entry[0] += 1
                    entry[1], entry[2] = min(entry[1], at), max(entry[2], at)
        rows = [(*key, *entry) for key, entry in counts.items()]
        columns = zip(*rows) if rows else [[]] * 6
        types = [pa.string()] * 3 + [pa.int64()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["source", "path", "type", "n", "first", "last"])

    rows = records.select("source", "raw_data", F.unix_micros("ingested_at").alias("at"))
    found = rows.mapInArrow(scan, "source string, path string, type string, n long, first long, last long")
    found = found.groupBy("source", "path", "type").agg(F.sum("n").alias("records"), F.min("first").alias("first"), F.max("last").alias("last"))
    whole = found.where("path is null").select("source", F.col("records").alias("whole"))
    return found.where("path is not null").join(whole, "source").select(
        "source", "path", "type", "records", (F.col("records") / F.col("whole")).alias("share"),
        F.timestamp_micros("first").alias("first_seen"), F.timestamp_micros("last").alias("last_seen"),
    )
