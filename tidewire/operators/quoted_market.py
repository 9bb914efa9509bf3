"""The quoted market over time: the quote that stood at each trade, and how long
each quote stood."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions import values as V
from tidewire.operators.ordered import running
from tidewire.session import materialize

HOUR_US = 3_600_000_000


def trades_beside_quotes(events: DataFrame) -> DataFrame:
    """Each trade with the latest uncrossed quote received at or before its trade time.

    ``events``: deduplicated trades and quotes with ``symbol``, ``received_at``
    and their typed ``trade`` or ``quote``.  Both kinds are put in one order of
    time, quotes first, and the last quote is carried along it per symbol, across
    the ranges that a busy symbol is dealt over.  Of quotes received at the same
    moment the one with the greatest update id counts.  A trade before its
    symbol's first quote has null quote columns.
    """
    trade, quote = F.col("trade"), F.col("quote")
    trade_time = V.trade_time(trade.getField("trade_time_ms"))
    sound = quote.isNotNull() & (quote.getField("ask_price") >= quote.getField("bid_price"))
    timed = events.filter(trade.isNotNull() | sound).select(
        "symbol", F.unix_micros(F.coalesce(trade_time, "received_at")).alias("at"), trade.isNotNull().alias("is_trade"),
        trade.getField("agg_trade_id").alias("agg_trade_id"), trade_time.alias("trade_time"),
        trade.getField("price").alias("price"), trade.getField("quantity").alias("quantity"),
        F.when(sound, F.struct(F.col("received_at").alias("quoted_at"), quote.getField("update_id").alias("update_id"),
                               quote.getField("bid_price").alias("bid_price"), quote.getField("ask_price").alias("ask_price"))).alias("quoted"))
    matched = running(timed, ["at", "is_trade"], {"standing": ("max", F.col("quoted"))}, by=("symbol",)).filter("is_trade")
    bid, ask = F.col("standing.bid_price"), F.col("standing.ask_price")
    return matched.select(
        "symbol", "agg_trade_id", "trade_time", "price", "quantity", F.col("standing.update_id").alias("update_id"),
        F.col("standing.quoted_at").alias("quoted_at"), bid.alias("bid_price"), ask.alias("ask_price"),
        F.when(F.col("price") > ask, "above_ask").when(F.col("price") < bid, "below_bid").when(ask.isNotNull(), "inside").alias("placement"))


def hourly_spread(quotes: DataFrame) -> DataFrame:
    """Spread and mid price per symbol and UTC hour, each quote weighted by the
    time until the next quote of its symbol.

    ``quotes``: deduplicated quotes with ``symbol``, ``received_at``,
    ``update_id``, ``bid_price`` and ``ask_price``.  Crossed quotes are left out,
    so the quote before one stands on.  A quote that stands over the end of an
    hour counts in each hour for its time there; a symbol's last quote stands for
    no time.  Hours in which no quote stood have no row.
    """
    spread, mid = V.spread(F.col("bid_price"), F.col("ask_price")), V.mid_price(F.col("bid_price"), F.col("ask_price"))
    # Two branches read the sound quotes, which may take much work to make.
    sound = materialize(quotes.filter(spread >= 0).select(
        "symbol", F.unix_micros("received_at").alias("at"), "update_id", spread.alias("spread"), mid.alias("mid")))
    ended = running(sound, ["at", "update_id"], {"before": ("max", F.struct("at", "update_id", "spread", "mid"))}, by=("symbol",), inclusive=False)
    # A quote ends the one before it, whose time is cut at the hours' borders.
    hour = lambda at: F.expr(f"{at} - pmod({at}, {HOUR_US})")
    counted = sound.select("symbol", hour("at").alias("hour"), F.lit(1).alias("quotes"), F.lit(0).cast("long").alias("stood_us"),
                           F.lit(None).cast("decimal(18,8)").alias("spread"), F.lit(None).cast("decimal(20,9)").alias("mid"))
    stood = ended.filter(F.col("before.at") < F.col("at")).select(
        "symbol", "at", "before", F.explode(F.sequence(hour("before.at"), hour("at"), F.lit(HOUR_US))).alias("hour")).select(
        "symbol", "hour", F.lit(0).alias("quotes"),
        (F.least("at", F.col("hour") + HOUR_US) - F.greatest("before.at", "hour")).alias("stood_us"), "before.spread", "before.mid")
    weighted = lambda value: F.sum(F.col(value) * F.col("stood_us").cast("decimal(10,0)")).cast("double") / F.sum("stood_us")
    return counted.union(stood).groupBy("symbol", F.timestamp_micros("hour").alias("quote_hour")).agg(
        F.sum("quotes").alias("quotes"), F.sum("stood_us").alias("stood_us"), weighted("spread").alias("avg_spread"),
        weighted("mid").alias("avg_mid")).filter("stood_us > 0")
