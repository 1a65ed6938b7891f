"""The quote query: stored facts joined to their coins, filtered, ordered newest first and paged.

Filters on the fact side (source, time range) are plain comparisons on scan
columns, so they reach the Parquet reader; the symbol filter is applied to the
coin dimension before the join, which keeps the side Spark may broadcast
small.  The join strategy is left to Catalyst and adaptive execution: the
dimension is broadcast when its measured size is under the broadcast
threshold, and a sort-merge join with skew splitting is used beyond it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.numbers import render_optional, render_price
from marketflow.functions.times import iso_text
from marketflow.operators.normalize import as_timestamp

MAX_PAGE_SIZE = 100


def like_pattern(s: str) -> str:
    """The case-insensitive containment pattern for a search text.

    ``%`` and ``_`` in the text stay wildcards; a backslash before an ordinary
    character stands for that character (Spark rejects such escapes, so the
    backslash is dropped); a trailing lone backslash is matched literally.
    """
    def escaped(match: re.Match) -> str:
        char = match[1]
        return "\\" + (char or "\\") if char in ("", "%", "_", "\\") else char

    return f"%{re.sub(r'\\(.?)', escaped, s.upper(), flags=re.DOTALL)}%"


def filter_symbol(coins: DataFrame, s: str | None) -> DataFrame:
    """Coins whose symbol contains ``s``, ignoring case; every coin when ``s`` is null or empty."""
    if not s:
        return coins
    return coins.where(F.col("symbol").ilike(like_pattern(s)))


def filter_source(facts: DataFrame, s: str | None) -> DataFrame:
    """Facts of source ``s`` lower-cased; the stored value is compared as it is."""
    if not s:
        return facts
    return facts.where(F.col("source") == s.lower())


def filter_time_range(facts: DataFrame, start=None, end=None) -> DataFrame:
    """Facts with ``start <= timestamp <= end``; each bound optional, both inclusive."""
    out = facts
    if start is not None:
        out = out.where(F.col("timestamp") >= as_timestamp(start))
    if end is not None:
        out = out.where(F.col("timestamp") <= as_timestamp(end))
    return out


def join_quotes_coins(facts: DataFrame, coins: DataFrame) -> DataFrame:
    """Inner equi-join on coin_id; orphan quotes drop out."""
    dim = coins.select("coin_id", "symbol", "name")
    return facts.join(dim, "coin_id", "inner")


def filtered_quotes(facts: DataFrame, coins: DataFrame, symbol=None, source=None,
                    start_date=None, end_date=None) -> DataFrame:
    """The unpaged base of the quote query: joined, every filter applied.

    Bulk readers should use this rather than walking pages: a deep page keeps
    ``offset + page_size`` rows per task.
    """
    f = filter_time_range(filter_source(facts, source), start_date, end_date)
    return join_quotes_coins(f, filter_symbol(coins, symbol))


def project_quotes(joined: DataFrame) -> DataFrame:
    """Quotes shaped for reading: float measures with zeros hidden, ISO time text."""
    return joined.select(*_projection())


def render_measures(facts: DataFrame) -> DataFrame:
    return facts.select(
        "quote_id",
        render_price(F.col("price_usd")).alias("price_usd"),
        render_optional(F.col("market_cap_usd")).alias("market_cap_usd"),
        render_optional(F.col("volume_24h_usd")).alias("volume_24h_usd"),
        render_optional(F.col("price_change_24h")).alias("price_change_24h"),
    )


def check_page(page: int, page_size: int) -> None:
    if not isinstance(page, int) or isinstance(page, bool) or page < 1:
        raise ValueError("page must be an integer >= 1")
    if not isinstance(page_size, int) or isinstance(page_size, bool) or not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"page_size must be an integer from 1 to {MAX_PAGE_SIZE}")


def _order() -> list[Column]:
    return [
        F.col("timestamp").desc(),
        F.col("source").asc(),
        F.col("symbol").asc(),
        F.col("quote_id").asc(),
    ]


def count_quotes(base: DataFrame) -> DataFrame:
    """Exactly one row: how many rows the query orders before paging."""
    return base.agg(F.count(F.lit(1)).alias("total_count"))


def page_summary(base: DataFrame, page: int = 1, page_size: int = 50) -> DataFrame:
    """Paging figures for one page of the query."""
    check_page(page, page_size)
    total = F.col("total_count")
    pages = F.when(total == 0, F.lit(0)).otherwise(
        ((total + F.lit(page_size - 1)) / F.lit(page_size)).cast("bigint")
    )
    return count_quotes(base).select(
        F.lit(page).cast("int").alias("page"),
        F.lit(page_size).cast("int").alias("page_size"),
        total.alias("total_count"),
        pages.alias("total_pages"),
        (F.lit(page) < pages).alias("has_next"),
        F.lit(page > 1).alias("has_previous"),
    )


def quote_page(base: DataFrame, page: int = 1, page_size: int = 50) -> DataFrame:
    """One page, newest first, ties by source, symbol and quote id; rank counts from 1.

    Planned as a top-k (``TakeOrderedAndProject`` with an offset), so no task
    sorts the whole result; the rank window runs over at most ``page_size``
    rows.
    """
    check_page(page, page_size)
    top = base.orderBy(*_order()).offset((page - 1) * page_size).limit(page_size)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_order())).cast("int"))
    return ranked.select("rank", *_projection())


def _projection() -> list[Column]:
    return [
        F.col("quote_id").alias("id"),
        F.col("coin_id"),
        F.col("symbol"),
        F.col("name"),
        render_price(F.col("price_usd")).alias("price_usd"),
        render_optional(F.col("market_cap_usd")).alias("market_cap_usd"),
        render_optional(F.col("volume_24h_usd")).alias("volume_24h_usd"),
        render_optional(F.col("price_change_24h")).alias("price_change_24h"),
        iso_text(F.col("timestamp")).alias("timestamp"),
        F.col("source"),
        iso_text(F.col("created_at")).alias("created_at"),
    ]
