"""Month arithmetic and recency expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_literal(month: str) -> Column:
    """``'YYYY-MM'`` as a date literal of the month's first day."""
    year, mon = (int(p) for p in month.split("-")[:2])
    return F.lit(_dt.date(year, mon, 1))


def add_months_text(month: str, months: int) -> str:
    """``'YYYY-MM'`` moved by ``months`` calendar months (a driver-side constant)."""
    year, mon = (int(p) for p in month.split("-")[:2])
    total = year * 12 + (mon - 1) + months
    return f"{total // 12:04d}-{total % 12 + 1:02d}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def months_since(last_held, cutoff: str | Column, offset: int = 2) -> Column:
    """``floor((days from last_held to the cutoff + offset) / 30)``.

    The cutoff is a ``YYYY-MM`` text or a date column.

    Day counts after the cutoff are negative and round down.  A missing
    ``last_held`` (never held) gives 0, so 0 means both "never held" and
    "held in the cutoff month".
    """
    days = F.datediff(month_literal(cutoff) if isinstance(cutoff, str) else cutoff, _col(last_held))
    return F.coalesce(F.floor((days + F.lit(offset)) / F.lit(30)).cast("int"), F.lit(0))


def whole_periods_since(last_held, cutoff: str, default_month: str,
                        period_days: int = 30) -> Column:
    """``floor(days since last_held / period_days)``, a never-held product
    counting from ``default_month``."""
    start = F.coalesce(_col(last_held), month_literal(default_month))
    days = F.datediff(month_literal(cutoff), start)
    return F.floor(days / F.lit(period_days)).cast("int")


def recency_bucket(months, bounds=(1, 2, 4, 6)) -> Column:
    """Six recency classes: 0 for 0 months, then one class per upper bound
    (``<=1``, ``<=2``, ``<=4``, ``<=6``; negatives fall in the first), else the last."""
    m = _col(months)
    expr = F.when(m == 0, F.lit(0))
    for i, bound in enumerate(bounds, start=1):
        expr = expr.when(m <= bound, F.lit(i))
    return expr.otherwise(F.lit(len(bounds) + 1))


def shift_month(month_text, months: int = 1) -> Column:
    """A ``YYYY-MM`` text moved by ``months`` calendar months, as ``YYYY-MM``."""
    d = F.try_to_date(_col(month_text), "yyyy-MM")
    return F.date_format(F.add_months(d, months), "yyyy-MM")
