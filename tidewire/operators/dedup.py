"""Replay-safe deduplication: keep one row per key, chosen by an ordering.

Implemented as an aggregation (``min`` of a struct that leads with the
ordering columns), not as a window: partial aggregation collapses copies of a
key on the map side, so an event replayed millions of times costs one row per
map task in the shuffle and never gathers on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str] | str, order: list[str]) -> DataFrame:
    """One row per ``keys``: the one whose ``order`` columns are smallest.

    Columns keep their names and their order in ``df``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    kept = df.groupBy(*keys).agg(F.min(packed).alias("_kept"))
    return kept.select(*[F.col(c) if c in keys else F.col("_kept").getField(c).alias(c) for c in df.columns])


def dedup_events(env: DataFrame) -> DataFrame:
    """One envelope per event_id: the earliest-received copy (lowest seq).

    A corrected payload arriving later is a duplicate and is dropped, and the
    result is the same on its own output (idempotent).
    """
    return keep_first(env, "event_id", ["seq"])
