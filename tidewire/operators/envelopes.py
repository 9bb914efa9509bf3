"""The common versioned envelope around accepted events, and its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions import values as V
from tidewire.operators.typed import event_columns

ENVELOPE_FIELDS = [
    "event_type", "event_id", "schema_version", "source",
    "partition_key", "occurred_at", "ingested_at", "payload",
]


def envelopes(
    classified: DataFrame,
    schema_version: str | F.Column = V.DEFAULT_SCHEMA_VERSION,
    source: str = V.DEFAULT_SOURCE,
    keep: tuple[str, ...] = ("seq",),
) -> DataFrame:
    """Wrap every accepted frame in its envelope.

    event_id hashes route, replay key and schema version; occurred_at is the
    trade time for trades and the receipt time for quotes (a quote carries no
    time of its own); ingest_hour is the UTC receipt hour.  ``keep`` names
    input columns to carry along.
    """
    ev = event_columns(classified)
    return ev.select(
        *keep,
        F.col("route").alias("event_type"),
        V.event_id(F.col("route"), F.col("dedup_key"), schema_version).alias("event_id"),
        F.lit(schema_version).alias("schema_version"),
        F.lit(source).alias("source"),
        F.col("symbol").alias("partition_key"),
        F.col("event_time").alias("occurred_at"),
        F.col("received_at").alias("ingested_at"),
        "payload",
        V.hour_key(F.col("received_at")).alias("ingest_hour"),
    )


def violation_reasons() -> F.Column:
    """The broken envelope rules of a row, as ``column:missing`` entries and
    ``partition_key:too_long``."""
    empty = F.array().cast("array<string>")
    parts = [
        F.when(F.col(c).isNull(), F.array(F.lit(f"{c}:missing"))).otherwise(empty)
        for c in ENVELOPE_FIELDS
    ]
    parts.append(
        F.when(F.char_length("partition_key") > V.MAX_PARTITION_KEY, F.array(F.lit("partition_key:too_long")))
        .otherwise(empty)
    )
    return F.concat(*parts)


def is_landable() -> F.Column:
    """True when the envelope passes every rule and may be landed."""
    ok = F.char_length("partition_key") <= V.MAX_PARTITION_KEY
    for c in ENVELOPE_FIELDS:
        ok = ok & F.col(c).isNotNull()
    return F.coalesce(ok, F.lit(False))


def envelope_violations(env: DataFrame) -> DataFrame:
    """One row per envelope and broken rule (the envelope has exactly the eight
    fields by construction, so only nulls and the key length can fail)."""
    return env.filter(~is_landable()).select(
        "seq",
        "event_type",
        "partition_key",
        F.char_length("partition_key").alias("key_length"),
        F.explode(violation_reasons()).alias("reason"),
    )
