"""Scalar feature expressions.

All are built-in Spark expressions, so they stay inside whole-stage code generation. They are safe
under ANSI mode: division by zero and impossible months give NULL instead of an error.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_sum(cols: Sequence[ColumnOrName]) -> Column:
    """Sum across columns of one row; a single NULL makes the sum NULL. A column may repeat."""
    return reduce(add, [_col(c) for c in cols])


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator``; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(_col(numerator), _col(denominator))


def count_equal(cols: Sequence[ColumnOrName], value=0) -> Column:
    """How many of ``cols`` equal ``value``; NULL values are not counted, so never NULL."""
    return reduce(add, [F.when(_col(c) == F.lit(value), F.lit(1)).otherwise(F.lit(0)) for c in cols])


def split_tokens(text: ColumnOrName, sep: str = "|") -> Column:
    """Array of the tokens of ``text`` split on the literal ``sep``; empty and repeated tokens kept."""
    return F.split(_col(text), re.escape(sep), -1)


def token_count(text: ColumnOrName, sep: str = "|") -> Column:
    """Number of tokens when ``text`` is split on the literal ``sep``.

    Empty and repeated tokens count and nothing is trimmed: '' is 1 token, 'A|' is 2, 'A||B' is 3.
    Counting is done as (occurrences of sep) + 1, which avoids building the token array.
    """
    t = _col(text)
    occurrences = (F.length(t) - F.length(F.replace(t, F.lit(sep), F.lit("")))) / F.lit(len(sep))
    return (occurrences + F.lit(1)).cast("int")


def _year_month(period: ColumnOrName) -> tuple[Column, Column]:
    p = _col(period)
    return F.floor(p / 100).cast("int"), (p % 100).cast("int")


def period_end(period: ColumnOrName) -> Column:
    """Last calendar day of the ``yyyyMM`` month; NULL for an impossible month."""
    year, month = _year_month(period)
    valid = (month >= 1) & (month <= 12)
    return F.when(valid, F.last_day(F.make_date(year, month, F.lit(1))))


def days_since(date: ColumnOrName, end: ColumnOrName) -> Column:
    """Days from ``date`` to ``end``; negative when the date falls after the end."""
    return F.datediff(_col(end), _col(date))


def month_index(period: ColumnOrName) -> Column:
    """Months since year 0 of a ``yyyyMM`` period, so consecutive calendar months differ by 1;
    NULL for an impossible month, which then is nobody's neighbour."""
    year, month = _year_month(period)
    return F.when((month >= 1) & (month <= 12), year * 12 + month - 1)


def shift_period(period: ColumnOrName, months: int) -> Column:
    """The ``yyyyMM`` period ``months`` calendar months later (earlier when negative)."""
    idx = month_index(period) + F.lit(months)
    return (F.floor(idx / 12) * 100 + (idx % 12) + 1).cast("int")


def delta(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """``current - previous``; NULL when either side is NULL."""
    return _col(current) - _col(previous)
