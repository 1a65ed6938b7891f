"""Declared schemas of the landed feeds and the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


STR, LONG, INT, TS = StringType(), LongType(), IntegerType(), TimestampType()
PRICE_T, MONEY_T, CHANGE_T = DecimalType(20, 8), DecimalType(20, 2), DecimalType(10, 4)

# Landed responses and files, as fetched.
GECKO_PAGES = _s(("poll", LONG), ("page", INT), ("fetched_at", TS), ("body", STR))
PAPRIKA_CATALOG = _s(("poll", LONG), ("pos", INT), ("fetched_at", TS), ("entry", STR))
PAPRIKA_TICKERS = _s(
    ("response_id", LONG), ("poll", LONG), ("coin_ref", STR), ("fetched_at", TS), ("body", STR)
)
CSV_DROPS = _s(("file_id", LONG), ("path", STR), ("modified_at", TS), ("content", STR))

# Stored tables.
COINS = _s(
    ("coin_id", STR), ("symbol", STR), ("name", STR), ("source", STR),
    ("created_at", TS), ("updated_at", TS),
)
MARKET_DATA = _s(
    ("quote_id", LONG), ("coin_id", STR), ("price_usd", PRICE_T), ("market_cap_usd", MONEY_T),
    ("volume_24h_usd", MONEY_T), ("price_change_24h", CHANGE_T), ("timestamp", TS),
    ("source", STR), ("created_at", TS),
)
PRICES = _s(
    ("price_id", LONG), ("coin_id", STR), ("price_usd", PRICE_T), ("market_cap_usd", MONEY_T),
    ("volume_24h_usd", MONEY_T), ("timestamp", TS), ("source", STR), ("created_at", TS),
)
ETL_RUNS = _s(
    ("run_id", LONG), ("source_name", STR), ("status", STR), ("started_at", TS),
    ("completed_at", TS), ("records_ingested", LONG), ("records_normalized", LONG),
    ("error_message", STR), ("run_metadata", STR),
)
ETL_CHECKPOINTS = _s(
    ("patch_id", LONG), ("source_name", STR), ("version", LONG), ("last_ingested_id", STR),
    ("last_ingested_timestamp", TS), ("last_successful_timestamp", TS), ("last_run_id", LONG),
    ("checkpoint_data", STR), ("updated_at", TS),
)
# raw_id rises in order of arrival among the records of a run.
RAW_RECORDS = _s(
    ("raw_id", LONG), ("run_id", LONG), ("source", STR), ("batch_id", LONG), ("page", INT), ("pos", INT),
    ("response_id", LONG), ("source_id", STR), ("raw_data", STR), ("ingested_at", TS),
)
# A landed record: which feed, which batch of it, and where in the batch.
RECORD_KEY = ("source", "batch_id", "page", "pos", "response_id")
# Run state is kept as appended start and finish events (see operators.runs).
# batch_id is the poll or file that the run took, if it took one alone, and reached the mark that
# its own records set.
RUN_EVENTS = _s(
    ("run_id", LONG), ("version", LONG), ("event", STR), ("source_name", STR), ("status", STR),
    ("started_at", TS), ("completed_at", TS), ("records_ingested", LONG),
    ("records_normalized", LONG), ("error_message", STR), ("batch_id", LONG), ("reached", TS),
)

# The common quote every feed is normalized into.
COMMON_QUOTE = _s(
    ("source", STR), ("batch_id", LONG), ("page", INT), ("pos", LONG), ("symbol", STR),
    ("name", STR), ("price_usd", PRICE_T), ("market_cap_usd", MONEY_T),
    ("volume_24h_usd", MONEY_T), ("price_change_24h", CHANGE_T), ("event_ts", TS),
    ("timestamp", TS), ("reject_reason", STR),
)

# Fact columns written by an ingest run, in output order.
FACT_COLUMNS = (
    "coin_id", "price_usd", "market_cap_usd", "volume_24h_usd", "price_change_24h",
    "timestamp", "source", "created_at",
)
FACT_KEY = ("coin_id", "timestamp", "source")

STORED = {
    "coins": COINS,
    "market_data": MARKET_DATA,
    "prices": PRICES,
    "etl_runs": ETL_RUNS,
    "etl_checkpoints": ETL_CHECKPOINTS,
    "raw_records": RAW_RECORDS,
}
LANDED = {
    "gecko_pages": GECKO_PAGES,
    "paprika_catalog": PAPRIKA_CATALOG,
    "paprika_tickers": PAPRIKA_TICKERS,
    "csv_drops": CSV_DROPS,
}
