"""Structured Streaming jobs: landing, validation, loads and running aggregates.

Every job reads its source as a stream, runs with a checkpoint under a
fresh folder of the session's shared checkpoint directory and, in the
``(spark, root)`` job form, drains what is available (``availableNow``)
before returning the final table as a DataFrame.
"""

from ledgerflow.streaming.chain import stream_topic_to_warehouse, trace_messages_to_warehouse
from ledgerflow.streaming.jobs import (
    land_stream_to_bronze,
    stream_bridge_completeness,
    stream_decode_counts,
    stream_first_seen_transactions,
    stream_gold_upsert,
    stream_payer_sessions,
    stream_payer_totals,
    stream_silver_clean,
    stream_spend_per_minute,
    stream_watermarked_minutes,
)

__all__ = [
    "land_stream_to_bronze",
    "stream_bridge_completeness",
    "stream_decode_counts",
    "stream_first_seen_transactions",
    "stream_gold_upsert",
    "stream_payer_sessions",
    "stream_payer_totals",
    "stream_silver_clean",
    "stream_spend_per_minute",
    "stream_topic_to_warehouse",
    "stream_watermarked_minutes",
    "trace_messages_to_warehouse",
]
