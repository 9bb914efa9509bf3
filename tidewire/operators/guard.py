"""Rejects trades whose time lies implausibly far ahead of their receipt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions import values as V
from tidewire.functions.durations import to_micros

IMPLAUSIBLE_TIME = "trade_time_ms:implausible_time"


def reject_future_trades(classified: DataFrame, max_ahead: str | None) -> DataFrame:
    """Classified frames in which an accepted trade more than ``max_ahead`` after
    its receipt counts as an invalid payload.  With None, nothing changes.

    On a stream this must come before any watermark: one clock decades ahead
    would otherwise make every later trade late.
    """
    if max_ahead is None:
        return classified
    ahead = F.unix_micros(V.trade_time(F.col("trade.trade_time_ms"))) - F.unix_micros("received_at")
    guarded = F.coalesce((F.col("status") == "accepted") & (F.col("route") == "aggTrade") & (ahead > to_micros(max_ahead)), F.lit(False))
    return classified.withColumns({
        "errors": F.when(guarded, F.array(F.lit(IMPLAUSIBLE_TIME))).otherwise(F.col("errors")),
        "status": F.when(guarded, "invalid_payload").otherwise(F.col("status")),
    })
