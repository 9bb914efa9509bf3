"""Derived values of trades, quotes and envelopes, exact and deterministic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SCHEMA_VERSION = "1.0.0"
DEFAULT_SOURCE = "feed"
MAX_PARTITION_KEY = 256


def trade_time(trade_time_ms: Column) -> Column:
    """Exchange trade time as a UTC instant (from T, not E)."""
    return F.timestamp_millis(trade_time_ms)


def notional(price: Column, quantity: Column) -> Column:
    """price * quantity; DECIMAL(17,8) x DECIMAL(20,8) keeps all 16 places."""
    return (price * quantity).cast("decimal(38,16)")


def spread(bid_price: Column, ask_price: Column) -> Column:
    """ask - bid, exact; negative for a crossed book."""
    return (ask_price - bid_price).cast("decimal(18,8)")


def mid_price(bid_price: Column, ask_price: Column) -> Column:
    """(ask + bid) / 2 exactly, as a product with 0.5 (9 places)."""
    return ((ask_price + bid_price) * F.lit(Decimal("0.5"))).cast("decimal(20,9)")


def dedup_key(symbol: Column, event_number: Column) -> Column:
    """Replay key ``SYMBOL:id`` with the id in plain digits."""
    return F.concat(symbol, F.lit(":"), event_number.cast("string"))


def event_id(event_type: Column, key: Column, schema_version: Column | str) -> Column:
    """Lower-case hex SHA-256 of ``event_type|dedup_key|schema_version`` in UTF-8.

    The payload is not hashed: a corrected payload is the same event, and a new
    schema version gives every event a new id.
    """
    version = F.lit(schema_version) if isinstance(schema_version, str) else schema_version
    return F.sha2(F.concat(event_type, F.lit("|"), key, F.lit("|"), version), 256)


def hour_key(ts: Column) -> Column:
    """``yyyy-MM-ddTHH`` of a timestamp in UTC (session time zone must be UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH")


def lag_ms(occurred_at: Column, ingested_at: Column) -> Column:
    """occurred_at - ingested_at in milliseconds, microsecond precision."""
    return (F.unix_micros(occurred_at) - F.unix_micros(ingested_at)) / F.lit(1000.0)


def millis_between(later: Column, earlier: Column) -> Column:
    """later - earlier in whole milliseconds, truncated toward zero."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.when(micros >= 0, F.floor(micros / 1000)).otherwise(F.ceil(micros / 1000)).cast("bigint")
