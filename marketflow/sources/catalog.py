"""The catalog-plus-ticker feed: coin lists in feed order and one nested ticker per coin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions import json as J


def scan_coin_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog entries that parse as JSON objects, keeping their feed position.

    An unreadable entry gives no row but keeps its position; an id listed
    twice gives two rows.  Fields are taken only when they have the expected
    JSON type.
    """
    v = F.try_parse_json("entry")
    return (
        catalog.select("poll", "pos", v.alias("v"))
        .where(J.is_object(F.col("v")))
        .select(
            "poll",
            "pos",
            J.string_field(F.col("v"), "$.id").alias("coin_ref"),
            J.string_field(F.col("v"), "$.symbol").alias("symbol"),
            J.string_field(F.col("v"), "$.name").alias("name"),
            J.integer_field(F.col("v"), "$.rank").alias("rank"),
            J.boolean_field(F.col("v"), "$.is_active").alias("is_active"),
        )
    )


def catalog_head(catalog: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` entries of every poll; positions count every entry, readable or not."""
    if n < 0:
        raise ValueError("n must not be negative")
    return catalog.where(F.col("pos") < n).select(
        "poll", "pos", J.string_field(F.try_parse_json("entry"), "$.id").alias("coin_ref")
    )


def ticker_bodies(tickers: DataFrame, keep_text: bool = False) -> DataFrame:
    """Tickers whose body is a JSON object with at least one field, body kept as a variant.

    With ``keep_text`` the body as landed is kept too, as ``body_text``.
    """
    text = [F.col("body").alias("body_text")] if keep_text else []
    return (
        tickers.select(
            "response_id", "poll", "coin_ref", "fetched_at", F.try_parse_json("body").alias("body"), *text
        )
        .where(J.is_nonempty_object(F.col("body")))
    )


def scan_tickers(tickers: DataFrame) -> DataFrame:
    """One row per usable ticker; null, ``{}``, truncated and non-object bodies are skipped."""
    return ticker_bodies(tickers).select(
        "response_id",
        "poll",
        "coin_ref",
        "fetched_at",
        J.string_field(F.col("body"), "$.id").alias("ticker_id"),
        F.to_json("body").alias("body"),
    )


def join_catalog_tickers(catalog: DataFrame, tickers: DataFrame, n: int = 100) -> DataFrame:
    """Pair each of the first ``n`` listed coins with its tickers of the same poll.

    An inner equi-join on (poll, coin_ref), compared exactly.  A coin listed at
    two positions pairs at both; missing and unusable tickers drop out.  Both
    sides hash-partition on (poll, coin_ref), so no single task sees a whole poll.
    """
    head = catalog_head(catalog, n).where(F.col("coin_ref").isNotNull())
    usable = ticker_bodies(tickers).select("poll", "coin_ref", "response_id")
    return head.join(usable, ["poll", "coin_ref"], "inner").select(
        "poll", "pos", "coin_ref", "response_id"
    )
