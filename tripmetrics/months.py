"""Helpers for the ``yyyy-MM`` month labels used in source file and partition names."""

import re
from datetime import date, timedelta


def month_of(day: date) -> str:
    """Return the label of the month containing ``day``."""
    return f"{day.year:04d}-{day.month:02d}"


def month_bounds(month: str) -> tuple[date, date]:
    """Return the start date (inclusive) and end date (exclusive) of ``month``."""
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"{month!r} is not a calendar month of the form yyyy-MM")
    start = date.fromisoformat(f"{month}-01")
    year_offset, next_month_index = divmod(start.month, 12)
    return start, date(start.year + year_offset, next_month_index + 1, 1)


def next_month(month: str) -> str:
    """Return the label of the month after ``month``."""
    return month_of(month_bounds(month)[1])


def previous_month(month: str) -> str:
    """Return the label of the month before ``month``."""
    return month_of(month_bounds(month)[0] - timedelta(days=1))


def month_range(first: str, last: str) -> list[str]:
    """Return the months from ``first`` to ``last``, inclusive."""
    if month_bounds(first) > month_bounds(last):
        raise ValueError(f"the range ends ({last}) before it begins ({first})")
    months = [first]
    while months[-1] != last:
        months.append(next_month(months[-1]))
    return months
