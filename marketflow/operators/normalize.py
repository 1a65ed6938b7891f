"""Source records to the common quote: cleaned identity, typed measures, event time, reject reason.

One normalizer serves every JSON feed; a ``FieldMap`` says where each common
column is found in that feed's records.  CSV records go through the same
cleaning with text inputs.  Nothing here writes or collects: each function is
a pure DataFrame transform built from column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions import ids
from marketflow.functions import json as J
from marketflow.functions import numbers as N
from marketflow.functions import text as T
from marketflow.functions import times

REJECT_IDENTITY = "identity"
REJECT_LENGTH = "length"
REJECT_OVERFLOW = "overflow"


def as_timestamp(value) -> Column:
    """A timestamp literal; naive datetimes and zone-less ISO text are read as UTC."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        return F.lit(value).cast("timestamp")
    raise TypeError(f"not a timestamp: {value!r}")


@dataclass(frozen=True)
class FieldMap:
    """Where a JSON feed keeps each common-quote field, as ``$``-paths."""

    symbol: str
    name: str
    price: str
    market_cap: str
    volume: str | None
    change: str | None
    last_updated: str | None
    provider_id: str = "$.id"


# The flat market feed.
MARKET_FIELDS = FieldMap(
    symbol="$.symbol",
    name="$.name",
    price="$.current_price",
    market_cap="$.market_cap",
    volume="$.total_volume",
    change="$.price_change_percentage_24h",
    last_updated="$.last_updated",
)
# The nested ticker feed: USD measures under quotes.USD.
TICKER_FIELDS = FieldMap(
    symbol="$.symbol",
    name="$.name",
    price="$.quotes.USD.price",
    market_cap="$.quotes.USD.market_cap",
    volume="$.quotes.USD.volume_24h",
    change="$.quotes.USD.percent_change_24h",
    last_updated="$.last_updated",
)

NORMALIZED = (
    "provider_id", "symbol", "name", "price_usd", "market_cap_usd", "volume_24h_usd",
    "price_change_24h", "event_ts", "timestamp", "stamped", "identity_reason", "reject_reason",
)


def _reject(identity: Column, symbol: Column, name: Column, overflow: Column) -> Column:
    return (
        F.when(identity.isNotNull(), F.lit(REJECT_IDENTITY))
        .when(T.length_violation(symbol, name), F.lit(REJECT_LENGTH))
        .when(overflow, F.lit(REJECT_OVERFLOW))
    )


def _measure_columns(texts: dict[N.Measure, Column | None]) -> tuple[list[Column], Column]:
    cols, overflow = [], F.lit(False)
    for m in N.MEASURES:
        text = texts.get(m)
        if text is None:
            cols.append(F.lit(None).cast(m.dtype).alias(m.column))
            continue
        value, over = N.parse_decimal(text, m)
        cols.append(value.alias(m.column))
        overflow = overflow | F.coalesce(over, F.lit(False))
    return cols, overflow


_EXPRESSIONS: dict[tuple, list[list[Column]]] = {}


def _json_stages(item: str, fields: FieldMap) -> list[list[Column]]:
    """The normalizer's projections for one field map, in three stages.

    The first stage pulls each field out of the variant once; the later ones
    work on those columns.  The run clock is read from column ``_batch_ts``,
    so the expressions depend only on the field map and are built once per
    Spark context.
    """
    v = F.col(item)

    def sub(path):
        return J.field(v, path) if path else F.lit(None).cast("variant")

    first = [
        J.scalar_text(v, fields.provider_id).alias("provider_id"),
        sub(fields.symbol).alias("_symbol_v"),
        sub(fields.name).alias("_name_v"),
        sub(fields.last_updated).alias("_updated_v"),
    ]
    texts = {}
    for m, path in (
        (N.PRICE, fields.price), (N.MARKET_CAP, fields.market_cap),
        (N.VOLUME, fields.volume), (N.CHANGE, fields.change),
    ):
        if path:
            first.append(N.decimal_text_from_variant(J.field(v, path)).alias(f"_{m.column}_text"))
            texts[m] = F.col(f"_{m.column}_text")
    measures, overflow = _measure_columns(texts)
    symbol_v, name_v = F.col("_symbol_v"), F.col("_name_v")

    def as_string(c):
        return F.when(J.kind(c) == "STRING", F.try_variant_get(c, "$", "string"))

    second = [
        T.canonical_symbol(as_string(symbol_v)).alias("symbol"),
        T.canonical_name(as_string(name_v)).alias("name"),
        *measures,
        times.parse_event_time(F.col("_updated_v")).alias("event_ts"),
        T.identity_reason_json(symbol_v, name_v).alias("identity_reason"),
        overflow.alias("_overflow"),
    ]
    third = [
        times.fill_timestamp(F.col("event_ts"), F.col("_batch_ts")).alias("timestamp"),
        F.col("event_ts").isNull().alias("stamped"),
        _reject(F.col("identity_reason"), F.col("symbol"), F.col("name"), F.col("_overflow")).alias(
            "reject_reason"
        ),
    ]
    return [first, second, third]


def _context_key() -> str:
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    return sc.applicationId if sc is not None else ""


def normalize_json(df: DataFrame, item: str, fields: FieldMap, batch_ts) -> DataFrame:
    """Add the common-quote columns to rows holding a JSON record as variant ``item``."""
    key = (_context_key(), item, fields)
    if key not in _EXPRESSIONS:
        _EXPRESSIONS[key] = _json_stages(item, fields)
    first, second, third = _EXPRESSIONS[key]
    staged = df.withColumn("_batch_ts", as_timestamp(batch_ts)).select("*", *first)
    staged = staged.select("*", *second).select("*", *third)
    return staged.select(*df.columns, *NORMALIZED)


def normalize_text(df: DataFrame, batch_ts, run: str | None = None) -> DataFrame:
    """Add the common-quote columns to all-text CSV rows (symbol, name, price_usd, market_cap).

    ``df`` also needs file_id, row and modified_at.  CSV files carry no quote
    time, so every record is stamped: the k-th unrejected priced record of a
    symbol (k from 0, in arrival order ``modified_at, file_id, row``) gets
    ``batch_ts`` plus k microseconds, so repeated symbols and re-delivered files
    never share a timestamp.  Other records get ``batch_ts``.  With records of several runs, ``run``
    names their column: each run counts for itself, and ``row`` gives the order over all its files.

    The count is split in two so that no task holds a hot symbol's whole
    history: an ordinal within each (file, symbol), plus an offset summed over
    that symbol's earlier files from a one-row-per-(symbol, file) aggregate.
    """
    batch = as_timestamp(batch_ts)
    raw = df.withColumnsRenamed(
        {"symbol": "_symbol", "name": "_name", "price_usd": "_price", "market_cap": "_cap"}
    )
    measures, overflow = _measure_columns(
        {
            N.PRICE: N.decimal_text_from_string(F.col("_price")),
            N.MARKET_CAP: N.decimal_text_from_string(F.col("_cap")),
        }
    )
    staged = raw.select(
        "*",
        F.lit(None).cast("string").alias("provider_id"),
        T.canonical_symbol(F.col("_symbol")).alias("symbol"),
        T.canonical_name(F.col("_name")).alias("name"),
        *measures,
        F.lit(None).cast("timestamp").alias("event_ts"),
        T.identity_reason_text(F.col("_symbol"), F.col("_name")).alias("identity_reason"),
        overflow.alias("_overflow"),
    )
    staged = staged.withColumn(
        "reject_reason",
        _reject(F.col("identity_reason"), F.col("symbol"), F.col("name"), F.col("_overflow")),
    )
    staged = staged.withColumn(
        "_valid", F.col("reject_reason").isNull() & F.col("price_usd").isNotNull()
    )
    runs = [run] if run else []
    in_file = Window.partitionBy(*runs, "file_id", "symbol", "_valid").orderBy("row")
    staged = staged.withColumn(
        "_ordinal", F.when(F.col("_valid"), F.row_number().over(in_file) - 1)
    )
    per_file = (
        staged.where("_valid")
        .groupBy(*runs, "symbol", "file_id", *([] if run else ["modified_at"]))
        .agg(F.count("*").alias("_n"), F.min("row").alias("_first"))
    )
    earlier = (
        Window.partitionBy(*runs, "symbol")
        .orderBy(*(["_first"] if run else ["modified_at", "file_id"]))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = per_file.select(
        *runs, "symbol", "file_id", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    staged = staged.join(offsets, [*runs, "symbol", "file_id"], "left")
    k = F.col("_offset") + F.col("_ordinal")
    kept = [c for c in df.columns if c not in ("symbol", "name", "price_usd", "market_cap")]
    return staged.select(
        *kept,
        "provider_id", "symbol", "name", "price_usd", "market_cap_usd", "volume_24h_usd",
        "price_change_24h", "event_ts",
        F.when(F.col("_valid"), times.add_micros(batch, k)).otherwise(batch).alias("timestamp"),
        F.lit(True).alias("stamped"),
        "identity_reason",
        "reject_reason",
    )


def normalize_markets(items: DataFrame, batch_ts) -> DataFrame:
    """Flat market records (``market_items``) in common-quote form, keyed by (poll, page, pos)."""
    return normalize_json(items, "item", MARKET_FIELDS, batch_ts).select(
        "poll", "page", "pos", *[c for c in NORMALIZED if c not in ("stamped", "identity_reason")]
    )


def normalize_tickers(bodies: DataFrame, batch_ts) -> DataFrame:
    """Nested tickers (``ticker_bodies``) in common-quote form, keyed by response_id."""
    return normalize_json(bodies, "body", TICKER_FIELDS, batch_ts).select(
        "response_id", "poll", "coin_ref",
        *[c for c in NORMALIZED if c not in ("provider_id", "stamped", "identity_reason")],
    )


def normalize_csv(rows: DataFrame, batch_ts) -> DataFrame:
    """CSV rows (``scan_csv`` plus modified_at) in common-quote form, keyed by (file_id, row)."""
    return normalize_text(rows, batch_ts).select(
        "file_id", "row",
        *[c for c in NORMALIZED if c not in ("provider_id", "stamped", "identity_reason")],
    )


QUOTE_COLUMNS = (
    "source", "batch_id", "page", "pos", "symbol", "name", "price_usd", "market_cap_usd",
    "volume_24h_usd", "price_change_24h", "event_ts", "timestamp", "reject_reason",
)


def tag(df: DataFrame, source: str, batch_id: str, page: Column | str | None, pos: str,
        arrival: tuple[Column, Column, Column]) -> DataFrame:
    """Give normalized rows the shared keys: source, batch_id, page, pos and ``arrival``."""
    page_col = F.lit(0) if page is None else (F.col(page) if isinstance(page, str) else page)
    return df.select(
        F.lit(source).alias("source"),
        F.col(batch_id).cast("bigint").alias("batch_id"),
        page_col.cast("int").alias("page"),
        F.col(pos).cast("bigint").alias("pos"),
        F.struct(*[a.cast("bigint").alias(n) for a, n in zip(arrival, "abc")]).alias("arrival"),
        *[c for c in df.columns if c not in ("source", "batch_id", "page", "pos", "arrival")],
    )


def union_sources(*frames: DataFrame) -> DataFrame:
    """All normalized feeds in one table of common quotes, nothing removed or merged."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def require_identity(quotes: DataFrame) -> DataFrame:
    """accepted and reason ('missing', 'not_text', 'empty') for every record."""
    return quotes.select(
        "source", "batch_id", "page", "pos",
        F.col("identity_reason").isNull().alias("accepted"),
        F.col("identity_reason").alias("reason"),
    )


def with_coin_id(quotes: DataFrame) -> DataFrame:
    return quotes.withColumn("coin_id", ids.coin_id(F.col("source"), F.col("symbol")))


def require_price(quotes: DataFrame) -> DataFrame:
    """Among accepted records, which make a fact: those with a parsed price (zero included)."""
    return with_coin_id(quotes.where(F.col("reject_reason").isNull())).select(
        "source", "batch_id", "page", "pos", "coin_id",
        F.col("price_usd").isNotNull().alias("makes_fact"),
    )


def audit_columns(quotes: DataFrame, batch_ts) -> DataFrame:
    """Stable ids and audit times for accepted records, before they are stored."""
    batch = as_timestamp(batch_ts)
    accepted = with_coin_id(quotes.where(F.col("reject_reason").isNull()))
    return accepted.select(
        "source", "batch_id", "page", "pos", "coin_id",
        F.when(F.col("price_usd").isNotNull(), ids.fact_id(F.col("coin_id"), F.col("timestamp"))).alias(
            "fact_id"
        ),
        batch.alias("created_at"),
        batch.alias("updated_at"),
        batch.alias("ingested_at"),
    )
