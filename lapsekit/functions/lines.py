"""Column expressions over order lines.

A purchase is a line with positive ``sales_net``, a return one with negative
``sales_net``; zero-value lines (free samples) and null values are neither.
The day of a line is the calendar date of ``date_order``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_day(col: str = "date_order") -> Column:
    """Calendar date of a timestamp; a time of day belongs to that day."""
    return F.to_date(F.col(col))


def is_purchase(col: str = "sales_net") -> Column:
    return F.coalesce(F.col(col) > 0, F.lit(False))


def is_return(col: str = "sales_net") -> Column:
    return F.coalesce(F.col(col) < 0, F.lit(False))


def channel_column(channel: str) -> str:
    """Column name for a channel's line count, e.g. ``ch_at_the_store``."""
    slug = re.sub(r"[^0-9a-z]+", "_", channel.lower()).strip("_")
    return f"ch_{slug}"


def channel_columns(channels: tuple[str, ...]) -> list[str]:
    names = [channel_column(c) for c in channels]
    if len(set(names)) != len(names):
        raise ValueError(f"channels {channels!r} give colliding column names {names!r}")
    return names


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double; null when the divisor is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def count_where(condition: Column) -> Column:
    """Number of rows of a group for which ``condition`` holds."""
    return F.coalesce(F.sum(F.when(condition, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long")
