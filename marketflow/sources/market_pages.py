"""The flat market feed: landed pages, each a JSON array of quotes, to one row per quote."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions import json as J


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per (poll, page): a re-delivered page is an identical copy and counts once."""
    return pages.dropDuplicates(["poll", "page"])


def _items_array(body):
    return F.try_variant_get(F.try_parse_json(body), "$", "array<variant>")


def top_market_pages(pages: DataFrame, n: int = 3) -> DataFrame:
    """Per poll, the first ``n`` pages, stopping at the first empty page.

    A page is empty if its body is null or an array with no elements; an
    unreadable page does not stop the poll.  ``items`` is the array length,
    null for unreadable or non-array bodies.  Pages past ``n`` are dropped
    first, in the scan, since an empty page beyond them cannot stop an earlier
    one; so the per-poll window holds at most ``n`` pages however large a
    poll is.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    p = distinct_pages(pages.where(F.col("page") <= n)).select(
        "poll", "page", "fetched_at", "body", F.size(_items_array("body")).alias("_n")
    )
    items = F.when(F.col("_n") >= 0, F.col("_n"))
    empty = F.col("body").isNull() | (items == 0)
    stop = F.min(F.when(empty, F.col("page"))).over(Window.partitionBy("poll"))
    return (
        p.withColumn("_stop", stop)
        .where(F.col("_stop").isNull() | (F.col("page") < F.col("_stop")))
        .select("poll", "page", "fetched_at", items.cast("int").alias("items"), "body")
    )


def market_items(pages: DataFrame) -> DataFrame:
    """Every JSON-object element of every readable array body, as a variant ``item``.

    Columns: poll, page, pos (0-based array index), fetched_at, item.
    Positions count every element, so a non-object element leaves a gap.
    """
    exploded = pages.select(
        "poll", "page", "fetched_at", F.posexplode(_items_array("body")).alias("pos", "item")
    )
    return exploded.where(J.is_object(F.col("item"))).select(
        "poll", "page", F.col("pos").cast("int").alias("pos"), "fetched_at", "item"
    )


def scan_market_pages(pages: DataFrame) -> DataFrame:
    """One row per quote of every distinct page, the item rendered back to JSON text."""
    return market_items(distinct_pages(pages)).select(
        "poll", "page", "pos", "fetched_at", F.to_json("item").alias("item")
    )
