"""Reporting calendar helpers for date columns and scalar run dates."""

import re
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_sub,
    dayofmonth,
    expr,
    last_day,
    month,
    quarter,
    trunc,
    year,
)

from tenorline.errors import InputError
from tenorline.functions import ColumnLike


def previous_quarter_end(day: ColumnLike) -> Column:
    """Return the last quarter end strictly before ``day``."""
    return date_sub(trunc(day, "quarter"), 1)


def next_month_start(day: ColumnLike) -> Column:
    """Return the first day of the following month, which is how monthly position extracts are dated."""
    return date_add(last_day(day), 1)


def is_quarter_end(day: ColumnLike) -> Column:
    """Return true on the last day of March, June, September and December."""
    return quarter(day) != quarter(date_add(day, 1))


def date_key(day: ColumnLike) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def stamp_literal(stamp: datetime) -> Column:
    """Return a load timestamp as a TIMESTAMP_NTZ literal, which is independent of time zone settings."""
    return expr(f"TIMESTAMP_NTZ '{stamp.isoformat(sep=' ')}'")


def parse_date(value: date | str, name: str) -> date:
    """Parse a date or a YYYY-MM-DD string. ``name`` identifies the parameter in error messages."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    if isinstance(value, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", value, re.ASCII):
        try:
            return date.fromisoformat(value)
        except ValueError as error:
            raise InputError(f"The {name} {value!r} is not a calendar day") from error
    raise InputError(f"The {name} must be given as YYYY-MM-DD, not {value!r}")


def quarter_end_before(run_date: date | str) -> date:
    """Return the reporting quarter end, which is the last one strictly before ``run_date``."""
    day = parse_date(run_date, "run date")
    quarter_start = date(day.year, day.month - (day.month - 1) % 3, 1)
    if quarter_start == date.min:
        raise InputError(f"No quarter ends before the run date {day}")
    return quarter_start - timedelta(days=1)
