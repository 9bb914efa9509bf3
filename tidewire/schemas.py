"""Fixed schemas of the input tables and of the landed records."""

from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FRAMES = StructType([
    StructField("seq", LongType()),
    StructField("received_at", TimestampType()),
    StructField("value", StringType()),
])

CAPTURE_LINES = StructType([
    StructField("path", StringType()),
    StructField("line_no", LongType()),
    StructField("modified_at", TimestampType()),
    StructField("line", StringType()),
])

FEED_CONFIGS = StructType([
    StructField("config_id", LongType()),
    StructField("environment", StringType()),
    StructField("symbols", StringType()),
    StructField("stream_types", StringType()),
    StructField("schema_version", StringType()),
])

# One landed envelope, as written to the hourly JSON Lines store.
ENVELOPE = StructType([
    StructField("event_id", StringType()),
    StructField("event_type", StringType()),
    StructField("schema_version", StringType()),
    StructField("source", StringType()),
    StructField("partition_key", StringType()),
    StructField("occurred_at", TimestampType()),
    StructField("ingested_at", TimestampType()),
    StructField("payload", StringType()),
    StructField("ingest_hour", StringType()),
])

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# One landed envelope of a configuration's own store.
CONFIGURED_ENVELOPE = StructType([StructField("config_id", LongType()), StructField("environment", StringType()), *ENVELOPE.fields])

# One rejected frame, as written to the rejected-record store.
REJECT = StructType([
    StructField("seq", LongType()),
    StructField("received_at", TimestampType()),
    StructField("stream", StringType()),
    StructField("status", StringType()),
    StructField("errors", ArrayType(StringType())),
    StructField("raw", StringType()),
    StructField("ingest_hour", StringType()),
])
