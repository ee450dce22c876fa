"""Column expressions used by the feature build; each returns a ``pyspark.sql.Column``."""

from monthwise.functions.columns import (
    count_equal,
    days_since,
    delta,
    month_index,
    period_end,
    ratio,
    row_sum,
    shift_period,
    split_tokens,
    token_count,
)

__all__ = [
    "count_equal",
    "days_since",
    "delta",
    "month_index",
    "period_end",
    "ratio",
    "row_sum",
    "shift_period",
    "split_tokens",
    "token_count",
]
