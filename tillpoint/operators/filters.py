"""Row filters of the sales reports: date window, branch list, exclusion lists."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.params import ReportParams


def ts_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal (midnight for a date)."""
    if isinstance(value, _dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def window_condition(col: str | Column, start, end, end_inclusive_day: bool = False) -> Column:
    """``start <= col <= end`` with dates read as midnight.

    ``end_inclusive_day`` widens the end to the whole end day (``< end + 1``).
    Both forms are plain comparisons that reach the Parquet scan as pushed
    filters.
    """
    c = F.col(col) if isinstance(col, str) else col
    lo = ts_literal(start)
    if end_inclusive_day:
        end_date = end.date() if isinstance(end, _dt.datetime) else end
        return (c >= lo) & (c < ts_literal(end_date + _dt.timedelta(days=1)))
    return (c >= lo) & (c <= ts_literal(end))


def in_window(df: DataFrame, col: str, params: ReportParams) -> DataFrame:
    """Rows of ``df`` whose ``col`` lies in the report window of ``params``."""
    return df.where(window_condition(col, params.start, params.end, params.end_inclusive_day))


def in_shops(df: DataFrame, shop_ids: Sequence[int] | None, col: str = "shop_id") -> DataFrame:
    """Rows of the selected shops (all rows when ``shop_ids`` is None)."""
    if shop_ids is None:
        return df
    return df.where(F.col(col).isin(list(shop_ids)))


def exclusion_condition(blocked_names: Sequence[str], blocked_comments: Sequence[str]) -> Column | None:
    """Filtered-mode predicate.

    A name filter rejects null names as well (``NOT IN`` is never true for a
    null), while the comment filter keeps null comments explicitly.
    """
    cond = None
    if blocked_names:
        cond = F.col("cust_name").isNotNull() & ~F.col("cust_name").isin(list(blocked_names))
    if blocked_comments:
        c = F.col("additional_comments")
        comment_ok = c.isNull() | ~c.isin(list(blocked_comments))
        cond = comment_ok if cond is None else cond & comment_ok
    return cond


def exclude_blocked(df: DataFrame, params: ReportParams) -> DataFrame:
    """Apply the Filtered-mode exclusions; Unfiltered mode keeps every bill."""
    if not params.filtered:
        return df
    cond = exclusion_condition(params.blocked_names, params.blocked_comments)
    return df if cond is None else df.where(cond)


def mentions_any(col: str, words: Sequence[str]) -> Column:
    """Case-insensitive substring match of any word; a null never matches."""
    c = F.lower(F.col(col))
    cond = None
    for w in words:
        hit = c.contains(w.lower())
        cond = hit if cond is None else cond | hit
    return F.coalesce(cond, F.lit(False))
