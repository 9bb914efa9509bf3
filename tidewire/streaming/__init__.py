"""The ingestion jobs as resumable Structured Streaming queries.

Every query has its own checkpoint folder and runs with an ``availableNow``
trigger by default (process what has arrived, then stop); a scheduler or a
long-running trigger can restart it at any time from its checkpoint.
"""
