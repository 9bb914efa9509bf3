"""Typed outputs of classified frames: trades, quotes, their derived values and
the rejected-frame log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from tidewire.functions import values as V
from tidewire.functions.contracts import QUOTE, TRADE


def one_per_seq(df: DataFrame) -> DataFrame:
    """One row per ``seq``: rows sharing a seq are stored copies of one frame.

    Copies are identical rows and everything derived from a row is a
    deterministic function of it, so dropping identical rows keeps exactly one
    row per seq; that is a hash aggregation on the row, combined map-side, so a
    frame stored many times never lands whole on one task.  Rows holding a
    VARIANT (not comparable) are reduced by seq instead.
    """
    if any(isinstance(f.dataType, VariantType) for f in df.schema.fields):
        return df.dropDuplicates(["seq"])
    return df.distinct()


def accepted_trades(classified: DataFrame) -> DataFrame:
    """Accepted aggTrade frames with their ten typed fields."""
    return classified.filter(F.col("trade").isNotNull()).select(
        "seq", "received_at", *[F.col("trade").getField(f.column).alias(f.column) for f in TRADE]
    )


def accepted_quotes(classified: DataFrame) -> DataFrame:
    """Accepted bookTicker frames with their six typed fields."""
    return classified.filter(F.col("quote").isNotNull()).select(
        "seq", "received_at", *[F.col("quote").getField(f.column).alias(f.column) for f in QUOTE]
    )


def trade_values(trades: DataFrame) -> DataFrame:
    """UTC trade time, exact notional and replay key of each trade."""
    return trades.select(
        "seq",
        "symbol",
        "agg_trade_id",
        V.trade_time(F.col("trade_time_ms")).alias("trade_time"),
        V.notional(F.col("price"), F.col("quantity")).alias("notional"),
        V.dedup_key(F.col("symbol"), F.col("agg_trade_id")).alias("dedup_key"),
    )


def quote_values(quotes: DataFrame) -> DataFrame:
    """Spread, mid price, replay key and crossed-book flag of each quote."""
    spread = V.spread(F.col("bid_price"), F.col("ask_price"))
    return quotes.select(
        "seq",
        "symbol",
        "update_id",
        spread.alias("spread"),
        V.mid_price(F.col("bid_price"), F.col("ask_price")).alias("mid_price"),
        V.dedup_key(F.col("symbol"), F.col("update_id")).alias("dedup_key"),
        (spread < 0).alias("is_crossed"),
    )


def rejected(classified: DataFrame, text: str = "value") -> DataFrame:
    """Frames that were not accepted, with status, reasons and the raw text."""
    return classified.filter(F.col("status") != "accepted").select(
        "seq", "received_at", "stream", "status", "errors", F.col(text).alias("raw")
    )


def with_event_fields(classified: DataFrame) -> DataFrame:
    """Add symbol, dedup_key (``SYMBOL:id``) and event_time to accepted frames
    (null on the others).  event_time is the trade time for trades and the
    receipt time for quotes."""
    trade, quote = F.col("trade"), F.col("quote")
    symbol = F.coalesce(trade.getField("symbol"), quote.getField("symbol"))
    number = F.coalesce(trade.getField("agg_trade_id"), quote.getField("update_id"))
    return classified.select(
        "*",
        symbol.alias("symbol"),
        V.dedup_key(symbol, number).alias("dedup_key"),
        F.when(trade.isNotNull(), V.trade_time(trade.getField("trade_time_ms")))
        .when(quote.isNotNull(), F.col("received_at")).alias("event_time"),
    )


def event_columns(classified: DataFrame) -> DataFrame:
    """Accepted frames with route, symbol, replay key and event time."""
    return with_event_fields(classified.filter(F.col("status") == "accepted"))
