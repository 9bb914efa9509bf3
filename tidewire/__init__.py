"""tidewire: exchange market-data ingestion on Spark.

Raw socket frames (JSON text) are decoded, routed to trades and best bid/ask
quotes, validated against fixed contracts, wrapped in versioned envelopes,
deduplicated by a deterministic event id and landed as hour-partitioned JSON
Lines -- on batch tables and on Structured Streaming alike.

Layout:
  functions/  Column -> Column building blocks (strict JSON, coercion, values)
  operators/  DataFrame -> DataFrame steps (classify, envelopes, dedup, reports)
  sources/    readers for frame tables, capture files and the landed store
  sinks/      hour-partitioned JSON Lines writers
  streaming/  the same jobs as resumable streaming queries
  plans/      end-to-end jobs over a data folder, one function per job
"""

from tidewire.session import prepare

__all__ = ["prepare"]
