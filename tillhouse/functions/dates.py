"""Date and calendar helpers.

Invoice timestamps are timezone-naive, so nothing here depends on the session time zone.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofweek,
    expr,
    get,
    hour,
    lit,
    month,
    quarter,
    to_date,
    year,
)

# In the order of Spark's dayofweek, which runs from Sunday (1) to Saturday (7).
WEEKDAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def month_fields(time_col: str = "invoice_date") -> dict[str, Column]:
    """Return the ``year`` and ``month`` of a timestamp or date column, for ``withColumns``."""
    return {"year": year(time_col), "month": month(time_col)}


def calendar_fields(time_col: str = "invoice_date") -> dict[str, Column]:
    """Return the date and calendar fields of a timestamp column, for ``withColumns``."""
    return {
        "order_date": to_date(time_col),
        **month_fields(time_col),
        "quarter": quarter(time_col),
        "dayofweek": dayofweek(time_col),
        "hour": hour(time_col),
    }


def weekday_name(time_col: str) -> Column:
    """Return the full English name of the weekday."""
    return get(lit(list(WEEKDAY_NAMES)), dayofweek(time_col) - 1)


def month_index(date_col: str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(date_col) * 12 + month(date_col)


def minutes_between(start_col: str, end_col: str) -> Column:
    """Return the minutes from ``start_col`` to ``end_col``, truncated toward zero."""
    return expr(f"CAST(CAST({end_col} - {start_col} AS INTERVAL MINUTE) AS int)")


def is_in_dates(date_col: str, dates: Collection[date | str | None]) -> Column:
    """Return whether ``date_col`` is in ``dates``. None matches null; the result is never null."""
    literals = ", ".join(
        sorted(f"DATE '{value}'" for value in dates if value is not None)
    )
    predicate = (
        f"{date_col} IS NOT NULL AND {date_col} IN ({literals})"
        if literals
        else "false"
    )
    return expr(f"{predicate} OR {date_col} IS NULL" if None in dates else predicate)


def distinct_months(
    dates: Collection[date | str | None],
) -> set[tuple[int | None, int | None]]:
    """Return the distinct (year, month) pairs in ``dates``, mapping None to (None, None)."""
    parsed = (date.fromisoformat(str(day)) for day in dates if day is not None)
    return {(day.year, day.month) for day in parsed} | (
        {(None, None)} if None in dates else set()
    )
