"""Integrity checks over the stored tables: duplicate keys, unmatched fact keys, constraints.

Each check is an aggregate or an anti-join over whole tables.  Key groups
carry the timestamp, so no single key can hold a large share of the rows; the
per-key work is combined map-side before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketflow.functions.text import NAME_MAX, SYMBOL_MAX
from marketflow.schemas import FACT_KEY

KEY = list(FACT_KEY)
SOURCE_MAX = 50


def duplicate_keys(facts: DataFrame, id_col: str = "quote_id") -> DataFrame:
    """Fact keys stored more than once, with their row count and sorted ids.

    Keys are counted first (a partial aggregate); ids are gathered only for
    the keys that repeat, so the list per key is as long as its copies.
    """
    dup = facts.groupBy(*KEY).count().where(F.col("count") > 1).select(*KEY)
    rows = facts.select(*KEY, id_col).join(dup, KEY, "left_semi")
    return rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list(id_col)).alias("quote_ids"),
    )


def reconcile_fact_tables(market_data: DataFrame, prices: DataFrame) -> DataFrame:
    """Keys present in exactly one of the two fact tables, with their row count there.

    One shuffle: both key sets are tagged, unioned and counted per key.
    """
    tagged = market_data.select(*KEY, F.lit("market_data").alias("t")).unionByName(
        prices.select(*KEY, F.lit("prices").alias("t"))
    )
    per_key = tagged.groupBy(*KEY).agg(
        F.count_if(F.col("t") == "market_data").alias("in_md"),
        F.count_if(F.col("t") == "prices").alias("in_prices"),
    )
    one_side = per_key.where((F.col("in_md") == 0) != (F.col("in_prices") == 0))
    return one_side.select(
        *KEY,
        F.when(F.col("in_md") > 0, F.lit("market_data")).otherwise(F.lit("prices")).alias("present_in"),
        F.greatest("in_md", "in_prices").cast("bigint").alias("rows"),
    )


def _violations(df: DataFrame, table: str, checks: list[tuple[str, Column]]) -> DataFrame:
    """One (table, row, reason) per check a row fails, all checks in a single pass over ``df``."""
    row_id = F.col(df.columns[0]).cast("string")
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(reason)) for reason, cond in checks]), lambda r: r.isNotNull()
    )
    return df.select(
        F.lit(table).alias("table_name"), row_id.alias("row_id"), F.explode(reasons).alias("reason")
    )


def _null_any(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _with_known(df: DataFrame, ref: str, ids: DataFrame, id_col: str) -> DataFrame:
    """``df`` with ``_known``: whether its non-null ``ref`` occurs in ``ids`` (distinct, small)."""
    known = ids.select(F.col(id_col).alias(ref)).distinct().withColumn("_known", F.lit(True))
    return df.join(known, ref, "left").withColumn("_known", F.coalesce("_known", F.lit(False)))


def _duplicated(df: DataFrame, key: list[str], table: str) -> DataFrame:
    id_col = df.columns[0]
    dup = df.groupBy(*key).count().where(F.col("count") > 1).select(*key)
    return df.join(dup, key, "left_semi").select(
        F.lit(table).alias("table_name"), F.col(id_col).cast("string").alias("row_id"),
        F.lit("duplicate_key").alias("reason"),
    )


def check_constraints(coins: DataFrame, market_data: DataFrame, prices: DataFrame,
                      checkpoints: DataFrame, runs: DataFrame) -> DataFrame:
    """Every (table, row, reason) that breaks a declared constraint; a valid store gives no rows.

    Reasons: required_null, too_long (characters, not bytes), orphan (a fact
    whose coin is missing, a checkpoint whose run is missing) and
    duplicate_key (every row of a repeated natural key).  Row-level checks and
    the orphan lookup share one pass over each table; the lookup side (coin or
    run ids) is a distinct key set that Catalyst broadcasts when it is small.
    Duplicates need a count per key first, then a semi-join back.
    """
    out = [
        _violations(
            coins,
            "coins",
            [
                ("required_null", _null_any(["symbol", "name", "source"])),
                (
                    "too_long",
                    (F.length("symbol") > SYMBOL_MAX) | (F.length("name") > NAME_MAX)
                    | (F.length("source") > SOURCE_MAX),
                ),
            ],
        ),
        _duplicated(coins, ["symbol", "source"], "coins"),
    ]
    for name, facts in (("market_data", market_data), ("prices", prices)):
        id_col = facts.columns[0]
        looked_up = _with_known(
            facts.select(id_col, "coin_id", "price_usd", "timestamp", "source"), "coin_id", coins, "coin_id"
        )
        out.append(
            _violations(
                looked_up.select(id_col, *[c for c in looked_up.columns if c != id_col]),
                name,
                [
                    ("required_null", _null_any(["coin_id", "price_usd", "timestamp", "source"])),
                    ("too_long", F.length("source") > SOURCE_MAX),
                    ("orphan", F.col("coin_id").isNotNull() & ~F.col("_known")),
                ],
            )
        )
        out.append(_duplicated(facts, KEY, name))
    looked_up = _with_known(checkpoints, "last_run_id", runs, "run_id")
    out.append(
        _violations(
            looked_up.select("patch_id", *[c for c in looked_up.columns if c != "patch_id"]),
            "etl_checkpoints",
            [
                ("required_null", F.col("source_name").isNull()),
                ("too_long", F.length("source_name") > SOURCE_MAX),
                ("orphan", F.col("last_run_id").isNotNull() & ~F.col("_known")),
            ],
        )
    )
    return reduce(DataFrame.unionByName, out).distinct()


def quarantine(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Split coins, market_data and prices into clean and violating rows, written below ``folder``.

    Clean rows go to ``folder/clean/<table>``, the others whole to
    ``folder/quarantine/<table>`` with the first reason that applies:
    required_null, too_long, orphan (no clean coin has the fact's coin_id), or
    duplicate_key (a row of the same key was stored earlier).  Keys hold few
    rows each, so ranking them leaves no task with many.  Returns table_name,
    row_id, reason and row_data of the rows taken out.
    """
    spark = tables["coins"].sparkSession
    checks = {
        "coins": (["symbol", "name", "source"], ["symbol", "source"],
                  (F.length("symbol") > SYMBOL_MAX) | (F.length("name") > NAME_MAX) | (F.length("source") > SOURCE_MAX)),
        "market_data": (["coin_id", "price_usd", "timestamp", "source"], KEY, F.length("source") > SOURCE_MAX),
        "prices": (["coin_id", "price_usd", "timestamp", "source"], KEY, F.length("source") > SOURCE_MAX),
    }
    taken, coins = [], None
    for name, (required, key, too_long) in checks.items():
        df = tables[name]
        row_id, columns = df.columns[0], df.columns
        reason = F.when(_null_any(required), F.lit("required_null")).when(too_long, F.lit("too_long"))
        if coins is not None:
            df = _with_known(df, "coin_id", coins, "coin_id")
            reason = reason.when(~F.col("_known"), F.lit("orphan"))
        stored_order = Window.partitionBy("_reason", *key).orderBy("created_at", row_id)
        judged = df.withColumn("_reason", reason).withColumn("_place", F.row_number().over(stored_order))
        judged = judged.withColumn("_reason", F.coalesce("_reason", F.when(F.col("_place") > 1, F.lit("duplicate_key"))))
        judged.select(*columns, F.col("_reason").alias("reason")).write.partitionBy("reason").parquet(f"{folder}/judged/{name}")
        judged = spark.read.schema(StructType([*tables[name].schema.fields, StructField("reason", StringType())])).parquet(f"{folder}/judged/{name}")
        judged.where("reason is null").drop("reason").write.parquet(f"{folder}/clean/{name}")
        judged.where("reason is not null").write.parquet(f"{folder}/quarantine/{name}")
        bad = spark.read.schema(judged.schema).parquet(f"{folder}/quarantine/{name}")
        taken.append(bad.select(F.lit(name).alias("table_name"), F.col(row_id).cast("string").alias("row_id"), "reason", F.to_json(F.struct(*columns)).alias("row_data")))
        if coins is None:
            coins = spark.read.schema(tables[name].schema).parquet(f"{folder}/clean/{name}")
    return reduce(DataFrame.unionByName, taken)
