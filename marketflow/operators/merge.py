"""Merging a normalized batch into the stored dimension and fact tables.

Uniqueness is kept without a unique index: the first arriving record of each
fact key wins inside the batch (an aggregate, so a hot key is combined
map-side instead of landing in one task), and keys already stored are removed
by an anti-join before the append.  Names follow the opposite rule: the last
arriving name of a coin is the one the dimension keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions import ids
from marketflow.functions.times import utc_from_micros
from marketflow.operators.normalize import as_timestamp, with_coin_id
from marketflow.schemas import FACT_KEY

KEY = list(FACT_KEY)


def accepted(quotes: DataFrame) -> DataFrame:
    """Records with a usable identity, priced or not, with their coin id."""
    return with_coin_id(quotes.where(F.col("reject_reason").isNull()))


def priced(quotes: DataFrame) -> DataFrame:
    """Accepted records that make a fact."""
    return accepted(quotes).where(F.col("price_usd").isNotNull())


def first_quote_per_key(facts: DataFrame, order: str = "arrival") -> DataFrame:
    """The first arriving record of each (coin_id, timestamp, source); event time never decides."""
    cols = [c for c in facts.columns if c not in KEY]
    first = facts.groupBy(*KEY).agg(F.min_by(F.struct(*cols), F.col(order)).alias("_r"))
    return first.select(*KEY, *[F.col(f"_r.{c}").alias(c) for c in cols])


def last_name_per_coin(quotes: DataFrame, order: str = "arrival") -> DataFrame:
    """The last arriving name of each (source, symbol), and how many distinct names were seen."""
    return quotes.groupBy("source", "symbol").agg(
        F.max_by("name", F.col(order)).alias("name"),
        F.countDistinct("name").alias("names"),
    )


def resolve_coin_ids(quotes: DataFrame, coins: DataFrame) -> DataFrame:
    """Each record's stored coin, matched exactly on (symbol, source); null if none."""
    return quotes.join(
        coins.select("symbol", "source", F.col("coin_id").alias("stored_coin_id")),
        ["symbol", "source"],
        "left",
    )


def batch_span(batch: DataFrame):
    """(sources, first, last): the batch's sources and quote-time range, or None when empty.

    One small aggregate; the values become literals, so filters built from
    them reach the Parquet reader and partition pruning.
    """
    span = batch.agg(
        F.unix_micros(F.min("timestamp")).alias("lo"),
        F.unix_micros(F.max("timestamp")).alias("hi"),
        F.collect_set("source").alias("sources"),
    ).first()
    if span is None or span["lo"] is None:
        return None
    return sorted(span["sources"]), utc_from_micros(span["lo"]), utc_from_micros(span["hi"])


def facts_near(stored: DataFrame, batch: DataFrame, span=None) -> DataFrame:
    """The stored facts of the batch's sources and time span, by literal filters that prune the scan."""
    span = span if span is not None else batch_span(batch)
    if span is None:
        return stored.limit(0)
    sources, first, last = span
    return stored.where(
        F.col("source").isin(*sources)
        & (F.col("timestamp") >= as_timestamp(first))
        & (F.col("timestamp") <= as_timestamp(last))
    )


def stored_keys_near(stored: DataFrame, batch: DataFrame, span=None) -> DataFrame:
    """The stored fact keys that could collide with the batch.

    The stored table is pruned to the batch's sources and time span (literals,
    so Parquet filters and partition pruning apply), then semi-joined with the
    batch keys; at scale the huge side is scanned once and never shuffled whole.
    ``span`` is ``batch_span(batch)`` when the caller already has it.
    """
    return facts_near(stored, batch, span).join(batch.select(*KEY).distinct(), KEY, "left_semi")


def anti_join_existing(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch records whose key is not stored; records sharing a key with each other all stay."""
    return batch.join(stored.select(*KEY), KEY, "left_anti")


def resolve_stored_facts(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """For each batch record, the fact stored under its key after the batch.

    Old keys show the stored row with the earliest created_at, then the
    smallest id; new keys show their first arriving record.  Losing records
    still get a row.
    """
    id_col = stored.columns[0]
    old = (
        stored.join(batch.select(*KEY).distinct(), KEY, "left_semi")
        .groupBy(*KEY)
        .agg(
            F.min_by(
                F.struct("price_usd", "market_cap_usd"), F.struct("created_at", id_col)
            ).alias("_old")
        )
    )
    first = first_quote_per_key(batch.select(*KEY, "arrival", "price_usd", "market_cap_usd"))
    first = first.select(*KEY, F.struct("price_usd", "market_cap_usd").alias("_new"))
    out = batch.drop("price_usd", "market_cap_usd").join(old, KEY, "left").join(first, KEY, "left")
    return out.select(
        "*",
        F.col("_old").isNull().alias("is_new"),
        F.coalesce(F.col("_old.price_usd"), F.col("_new.price_usd")).alias("price_usd"),
        F.coalesce(F.col("_old.market_cap_usd"), F.col("_new.market_cap_usd")).alias("market_cap_usd"),
    ).drop("_old", "_new")


def new_facts(batch: DataFrame, stored_keys: DataFrame, batch_ts, with_change: bool = True) -> DataFrame:
    """Facts to append: first arrival per key, minus keys already stored.

    Later records with the same key and keys stored (even twice) add nothing,
    so a batch applied twice appends nothing the second time.
    """
    measures = ["price_usd", "market_cap_usd", "volume_24h_usd"] + (
        ["price_change_24h"] if with_change else []
    )
    first = first_quote_per_key(batch.select(*KEY, "arrival", *measures))
    fresh = anti_join_existing(first, stored_keys)
    return fresh.select(
        "coin_id", *measures, "timestamp", "source", as_timestamp(batch_ts).alias("created_at")
    )


def coin_changes(coins: DataFrame, names: DataFrame, batch_ts) -> DataFrame:
    """Coin rows to append: pairs new to the dimension and stored pairs whose name changed.

    ``names`` is ``last_name_per_coin`` of the batch.  A rename keeps the
    stored coin_id and created_at and moves updated_at to ``batch_ts``; the
    comparison is exact and case-sensitive.
    """
    ts = as_timestamp(batch_ts)
    stored = coins.select(
        "source", "symbol",
        F.col("coin_id").alias("_id"), F.col("name").alias("_name"), F.col("created_at").alias("_created"),
    )
    joined = names.join(stored, ["source", "symbol"], "left")
    changed = joined.where(F.col("_id").isNull() | ~F.col("name").eqNullSafe(F.col("_name")))
    return changed.select(
        F.coalesce(F.col("_id"), ids.coin_id(F.col("source"), F.col("symbol"))).alias("coin_id"),
        "symbol",
        "name",
        "source",
        F.coalesce(F.col("_created"), ts).alias("created_at"),
        ts.alias("updated_at"),
    )


def coin_changes_in_turn(coins: DataFrame, quotes: DataFrame) -> DataFrame:
    """Coin rows to append after many batches, each merged as by ``coin_changes`` in turn.

    ``quotes`` are accepted records with batch_id and started_at, the clock of their batch.
    Each coin that any batch adds or renames gets one row, as the last change leaves it.
    """
    names = quotes.groupBy("source", "symbol", "batch_id", "started_at").agg(
        F.max_by("name", "arrival").alias("name"), F.max("arrival").alias("arrival")
    )
    # A coin has one row here for each batch that names it.
    turn = Window.partitionBy("source", "symbol").orderBy("arrival")
    names = names.withColumn("_before", F.lag("name").over(turn))
    stored = coins.select(
        "source", "symbol",
        F.col("coin_id").alias("_id"), F.col("name").alias("_name"), F.col("created_at").alias("_created"),
    )
    joined = names.join(stored, ["source", "symbol"], "left")
    changed = joined.where(~F.col("name").eqNullSafe(F.coalesce("_before", "_name")))
    return changed.groupBy("source", "symbol").agg(
        F.coalesce(F.first("_id"), ids.coin_id(F.col("source"), F.col("symbol"))).alias("coin_id"),
        F.max_by("name", "arrival").alias("name"),
        F.coalesce(F.first("_created"), F.min_by("started_at", "arrival")).alias("created_at"),
        F.max_by("started_at", "arrival").alias("updated_at"),
    ).select("coin_id", "symbol", "name", "source", "created_at", "updated_at")


def upsert_coins(coins: DataFrame, names: DataFrame, batch_ts) -> DataFrame:
    """The coin dimension after merging a batch: one row per (source, symbol) in either."""
    changes = coin_changes(coins, names, batch_ts)
    untouched = coins.join(changes.select("source", "symbol"), ["source", "symbol"], "left_anti")
    return untouched.select(*changes.columns).unionByName(changes)
