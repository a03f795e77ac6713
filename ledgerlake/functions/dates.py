"""Column expressions for calendar arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A release day written as two-digit day, two-digit month and four-digit year.
DAY_MONTH_YEAR_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date_literal(value: dt.date | str | None) -> Column:
    """A date literal; ``None`` means the session's current date."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def month_start(c: Column | str) -> Column:
    """First day of the date's calendar month, as a date."""
    return F.trunc(_col(c), "month")


def months_ago(as_of: Column, n: int) -> Column:
    """``as_of`` minus ``n`` months, clamped to the end of a shorter month."""
    return F.add_months(as_of, -n)


def strict_day_month_year(c: Column | str) -> Column:
    """Parse ``dd-MM-yyyy`` strictly: right shape and a real calendar day, else NULL."""
    s = _col(c)
    return F.when(s.rlike(DAY_MONTH_YEAR_SHAPE), F.try_to_date(s, "dd-MM-yyyy"))


def months_between_calendar(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def is_weekend(c: Column | str) -> Column:
    """True on Saturday and Sunday, NULL for a NULL date."""
    return F.dayofweek(_col(c)).isin(1, 7)
