"""The three age formulas, each kept where its job uses it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(ts: Column) -> Column:
    """Calendar date of a timestamp (with or without zone)."""
    return F.to_date(ts)


def age_at_observation(birth: Column, at_date: Column) -> Column:
    """Whole days from birth to ``at_date``, floor-divided by 365 (-1 day gives -1)."""
    return F.floor(F.datediff(at_date, birth) / F.lit(365)).cast("int")


def age_at_scoring(birth: Column, as_of: Column) -> Column:
    """Days from birth to ``as_of`` divided by 365, truncated toward zero."""
    return (F.datediff(as_of, birth) / F.lit(365)).cast("int")


def calendar_age(birth: Column, as_of: Column) -> Column:
    """Completed calendar years: birthday anniversaries on or before ``as_of``.

    A 29 February birthday has its anniversary on 28 February in common years. Null
    when birth is null or after ``as_of``.
    """
    leap_year = F.dayofmonth(F.last_day(F.make_date(F.year(as_of), F.lit(2), F.lit(1)))) == 29
    feb29 = (F.month(birth) == 2) & (F.dayofmonth(birth) == 29)
    anniversary_day = F.when(feb29 & ~leap_year, F.lit(28)).otherwise(F.dayofmonth(birth))
    before_anniversary = (F.month(as_of) < F.month(birth)) | (
        (F.month(as_of) == F.month(birth)) & (F.dayofmonth(as_of) < anniversary_day)
    )
    years = F.year(as_of) - F.year(birth) - F.when(before_anniversary, 1).otherwise(0)
    return F.when(birth <= as_of, years.cast("int"))
