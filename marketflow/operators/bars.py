"""What stored quotes say about the market: daily bars, differences between feeds, and its state at a time.

Repeated fact keys count once, with the row that was stored first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.operators.normalize import as_timestamp
from marketflow.schemas import FACT_KEY
from marketflow.sources.tables import utc_day

KEY = list(FACT_KEY)


def first_stored(quotes: DataFrame, *columns: str) -> DataFrame:
    """One row for each fact key with these columns of its first stored row: least created_at, then least id."""
    first = F.min_by(F.struct(*columns), F.struct("created_at", "quote_id")).alias("_r")
    return quotes.groupBy(*KEY).agg(first).select(*KEY, "_r.*")


def daily_bars(quotes: DataFrame, coins: DataFrame) -> DataFrame:
    """Opening, highest, lowest and closing price of each coin, source and UTC day with a quote.

    Quotes of unknown coins are left out.  Coins are joined to the finished bars, which are
    far fewer than the quotes.
    """
    counted = first_stored(quotes, "price_usd", "volume_24h_usd").withColumn("day", utc_day(F.col("timestamp")))
    bars = counted.groupBy("coin_id", "source", "day").agg(
        F.min_by("price_usd", "timestamp").alias("open"), F.max("price_usd").alias("high"), F.min("price_usd").alias("low"),
        F.max_by("price_usd", "timestamp").alias("close"), F.max_by("volume_24h_usd", "timestamp").alias("volume_24h_usd"),
        F.count("*").alias("quotes"),
    )
    return bars.join(coins.select("coin_id", "symbol", "name"), "coin_id").select(
        "coin_id", "source", "day", "symbol", "name", "open", "high", "low", "close", "volume_24h_usd", "quotes"
    )


def compare_feeds(bars: DataFrame) -> DataFrame:
    """For each symbol and day with bars of two sources or more: the lowest and highest close, and how far apart they are.

    Of sources with the same close, the first by name is given.
    """
    days = bars.groupBy("symbol", "day").agg(
        F.count_distinct("source").alias("feeds"),
        F.min(F.struct("close", "source")).alias("low"),
        F.min(F.struct((-F.col("close")).alias("below"), "source", "close")).alias("high"),
    ).where("feeds > 1")
    lowest, highest = F.col("low.close"), F.col("high.close")
    spread = F.when(lowest > 0, (highest - lowest).cast("double") / lowest.cast("double"))
    return days.select(
        "symbol", "day", "feeds", lowest.alias("lowest"), F.col("low.source").alias("lowest_source"),
        highest.alias("highest"), F.col("high.source").alias("highest_source"), spread.alias("spread"),
    )


def market_snapshot(quotes: DataFrame, coins: DataFrame, as_of) -> DataFrame:
    """Each coin's newest quote as known at ``as_of``, and the change of its price over the day before.

    Quotes for later times and quotes stored later are not known yet.  One aggregate per coin and
    source finds both prices, combined before the shuffle, so a hot coin is never in one task.
    """
    as_of = as_timestamp(as_of)
    known = quotes.where((F.col("timestamp") <= as_of) & (F.col("created_at") <= as_of))
    # The newest quote, and of rows with its time the first stored.
    newest = F.struct("timestamp", (-F.unix_micros("created_at")).alias("c"), (-F.col("quote_id")).alias("q"))
    before = F.when(F.col("timestamp") <= as_of - F.expr("INTERVAL 24 HOURS"), newest)
    found = known.groupBy("coin_id", "source").agg(
        F.max_by(F.struct("timestamp", "price_usd", "market_cap_usd", "volume_24h_usd"), newest).alias("now"),
        F.max_by("price_usd", before).alias("price_before"),
    )
    change = (F.col("price_usd") - F.col("price_before")).cast("double") * 100 / F.col("price_before").cast("double")
    return found.join(coins.select("coin_id", "symbol", "name"), "coin_id").select(
        "coin_id", "source", "symbol", "name", "now.*", "price_before"
    ).withColumn("change_pct", F.when(F.col("price_before") > 0, change))


def weekly_medians(quotes: DataFrame) -> DataFrame:
    """The lower median of the prices above 0 of each coin, source and week (from Monday, UTC).

    rows: distinct prices with their counts, cut into ranges so that a hot coin spreads over tasks.
    """
    from marketflow.operators.ordinals import slice_positions
    from marketflow.sources.tables import scratch_dir
    from pyspark.sql import Window

    week = ["coin_id", "source", "week"]
    counts = quotes.where("price_usd > 0").groupBy(*week, "price_usd").agg(F.count("*").alias("n"))
    path = scratch_dir(quotes.sparkSession, "prices")
    slice_positions(counts, week, ["price_usd"]).write.parquet(path)
    rows = quotes.sparkSession.read.parquet(path)
    sizes = rows.groupBy(*week, "slice").agg(F.sum("n").alias("size"))
    slices = Window.partitionBy(*week).orderBy("slice")  # few rows: one for each range of a week's prices
    sizes = sizes.select(
        *week, "slice", (F.sum("size").over(slices) - F.col("size")).alias("before"), F.sum("size").over(Window.partitionBy(*week)).alias("all")
    )
    middle = F.floor((F.col("all") + 1) / 2)
    # Only the range that holds the middle is gone through price by price.
    holding = sizes.withColumn("upto", F.lead("before", 1).over(slices)).where((F.col("before") < middle) & (F.col("upto").isNull() | (middle <= F.col("upto"))))
    inside = rows.join(holding, [*week, "slice"])
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(*week).orderBy("price_usd").rowsBetween(Window.unboundedPreceding, 0))
    return inside.withColumn("reached", upto).where(F.col("reached") >= middle).groupBy(*week).agg(F.min("price_usd").alias("typical"))


def week_of(ts: Column) -> Column:
    """The Monday of a timestamp's UTC week."""
    return F.trunc(utc_day(ts), "week")


def suspect_prices(quotes: DataFrame, factor=10) -> DataFrame:
    """Quotes whose price is 0 or below, or off its coin's typical price of the week by a factor or more."""
    quotes = quotes.select("quote_id", "coin_id", "source", "timestamp", "price_usd", week_of(F.col("timestamp")).alias("week"))
    price, typical, factor = F.col("price_usd"), F.col("typical"), F.lit(factor).cast("decimal(10,2)")
    rows = quotes.join(weekly_medians(quotes), ["coin_id", "source", "week"], "left")
    odd = (price <= 0) | (price >= typical * factor) | (price * factor <= typical)
    return rows.where(odd).select("quote_id", "coin_id", "source", "timestamp", "price_usd", "typical", (price.cast("double") / typical.cast("double")).alias("ratio"))
