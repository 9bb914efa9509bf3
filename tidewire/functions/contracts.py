"""The trade and quote contracts, described once as data.

Each field names its wire key, its column, how its value is read and which
rule it must pass.  Both the typed projection and the ordered error list are
derived from these tables (see ``tidewire.functions.coerce``).
"""

from __future__ import annotations

from dataclasses import dataclass

# Millisecond epoch bounds a trade's E and T must fall within, inclusive.
MIN_TIME_MS = 1_500_000_000_000
MAX_TIME_MS = 4_000_000_000_000

# Exclusive magnitude limits of the decimal columns, DECIMAL(17,8) and DECIMAL(20,8).
PRICE_LIMIT = 10**9
QUANTITY_LIMIT = 10**12


@dataclass(frozen=True)
class Field:
    wire: str          # key on the wire, e.g. "p"
    column: str        # typed column and long-name key, e.g. "price"
    kind: str          # "string", "long", "decimal" or "boolean"
    rule: str | None = None   # "positive", "non_negative", "time", "upper"
    limit: int | None = None  # exclusive magnitude limit for decimals

    @property
    def sql_type(self) -> str:
        if self.kind == "decimal":
            return "decimal(17,8)" if self.limit == PRICE_LIMIT else "decimal(20,8)"
        return {"string": "string", "long": "bigint", "boolean": "boolean"}[self.kind]


TRADE = (
    Field("e", "event_type", "string"),
    Field("E", "event_time_ms", "long", rule="time"),
    Field("s", "symbol", "string", rule="upper"),
    Field("a", "agg_trade_id", "long"),
    Field("p", "price", "decimal", rule="positive", limit=PRICE_LIMIT),
    Field("q", "quantity", "decimal", rule="positive", limit=QUANTITY_LIMIT),
    Field("f", "first_trade_id", "long"),
    Field("l", "last_trade_id", "long"),
    Field("T", "trade_time_ms", "long", rule="time"),
    Field("m", "is_buyer_maker", "boolean"),
)

QUOTE = (
    Field("u", "update_id", "long"),
    Field("s", "symbol", "string", rule="upper"),
    Field("b", "bid_price", "decimal", rule="non_negative", limit=PRICE_LIMIT),
    Field("B", "bid_qty", "decimal", rule="non_negative", limit=QUANTITY_LIMIT),
    Field("a", "ask_price", "decimal", rule="non_negative", limit=PRICE_LIMIT),
    Field("A", "ask_qty", "decimal", rule="non_negative", limit=QUANTITY_LIMIT),
)

# Keys the feed sends beside a trade's contract fields (ignored when reading).
TRADE_EXTRA_KEYS = {"M": "BOOLEAN"}

CONTRACTS = {"aggTrade": TRADE, "bookTicker": QUOTE}

# Strings a boolean field accepts, compared case-insensitively.
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")
