"""Structured Streaming jobs: incremental row features, keyed running totals, upserts and scoring."""

from monthwise.streaming.jobs import (
    streaming_month_scoring,
    streaming_profile_token_summary,
    streaming_roaming_month_summary,
    streaming_spine_upsert,
    streaming_traffic_row_features,
)

__all__ = [
    "streaming_month_scoring",
    "streaming_profile_token_summary",
    "streaming_roaming_month_summary",
    "streaming_spine_upsert",
    "streaming_traffic_row_features",
]
