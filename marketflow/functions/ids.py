"""Stable identifiers derived from natural keys, so replays give the same ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def coin_id(source: Column, symbol: Column) -> Column:
    """Lower-case md5 hex of the UTF-8 text ``source:symbol``."""
    return F.md5(F.concat(source, F.lit(":"), symbol))


def fact_id(coin: Column, ts: Column) -> Column:
    """md5 hex of ``coin_id:microseconds-since-1970``."""
    return F.md5(F.concat(coin, F.lit(":"), F.unix_micros(ts).cast("string")))


def long_id(*parts: Column) -> Column:
    """A non-negative 60-bit integer digest of the parts, for BIGINT key columns."""
    text = F.concat_ws("\u0001", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def fact_row_id(table: str) -> Column:
    """The id of a row of a fact table, from its key columns."""
    return long_id(F.lit(table), F.col("coin_id"), F.unix_micros("timestamp"), F.col("source"))
