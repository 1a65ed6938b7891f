"""Builders for small landed and stored tables written by the tests themselves."""

from __future__ import annotations

import json

from marketflow import schemas


def write(spark, folder: str, name: str, rows: list[tuple]) -> None:
    schema = schemas.LANDED.get(name) or schemas.STORED[name]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def empty_store(spark, folder: str) -> None:
    for name in ("coins", "market_data", "prices", "etl_runs", "etl_checkpoints"):
        write(spark, folder, name, [])


def page(poll: int, page_no: int, fetched_at, items) -> tuple:
    body = items if isinstance(items, str) or items is None else json.dumps(items)
    return (poll, page_no, fetched_at, body)


def quote(symbol, name, price, updated, **extra) -> dict:
    out = {"id": f"id-{symbol}", "symbol": symbol, "name": name, "current_price": price,
           "market_cap": extra.pop("market_cap", 1000), "total_volume": extra.pop("total_volume", 10),
           "price_change_percentage_24h": extra.pop("change", 1.5), "last_updated": updated}
    out.update(extra)
    return out
