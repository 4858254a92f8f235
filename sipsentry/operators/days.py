"""Choose the day a run judges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_OFFSET_DAYS = -5

# A day given as a date or an ISO string; None means today where a reference day is asked for.
RunDay = dt.date | str | None


def resolve_run_day(as_of: dt.date | str | None = None, offset_days: int = DEFAULT_OFFSET_DAYS) -> dt.date:
    """``as_of + offset_days`` calendar days, resolved once on the driver.

    ``as_of`` defaults to today's date.  Resolving the day once and passing it
    to every stage as a literal keeps the filter and the stamped ``found_time``
    of a run in agreement, whatever clocks the executors have.
    """
    if as_of is None:
        as_of = dt.date.today()
    elif isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return as_of + dt.timedelta(days=offset_days)


def filter_run_day(
    knowledge: DataFrame,
    as_of: dt.date | str | None = None,
    offset_days: int = DEFAULT_OFFSET_DAYS,
    column: str = "stat_time",
) -> DataFrame:
    """Keep every row of the single run day, repeats included, columns unchanged.

    The test is equality on one day, not a range.  The literal predicate is
    pushed into the Parquet scan (and prunes ``stat_time`` partitions).
    """
    day = resolve_run_day(as_of, offset_days)
    return knowledge.where(F.col(column) == F.lit(day))


def filter_day_range(
    df: DataFrame, from_day: dt.date | str | None, to_day: dt.date | str | None, column: str = "stat_time"
) -> DataFrame:
    """Keep rows whose day lies in ``[from_day, to_day]``; None leaves that end open."""
    df = df.where(F.col(column).isNotNull())
    if from_day is not None:
        df = df.where(F.col(column) >= F.lit(str(from_day)).cast("date"))
    if to_day is not None:
        df = df.where(F.col(column) <= F.lit(str(to_day)).cast("date"))
    return df
