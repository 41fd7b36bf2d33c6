"""Column functions for the day keys of the raw series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date_key(key: Column | str) -> Column:
    """A ``YYYYMMDD`` number as a date; NULL, short or impossible keys give NULL.

    The key is split into year, month and day with integer arithmetic and built
    into a calendar date that must exist, so ``20230230`` and ``19990431`` are
    rejected instead of rolled over. No string is formatted or parsed per row,
    and the expression stays small, which matters because the optimizer copies
    it into every filter it pushes down to the scan.
    """
    key = F.col(key) if isinstance(key, str) else key
    year = (key / 10000).cast("int")
    month = (key / 100).cast("int") % 100
    day = key % 100
    zero = F.lit(0)
    built = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return F.when(key.between(10000101, 99991231), built.cast("date"))


def days_in_year(year: Column) -> Column:
    """365 or 366, the number of calendar days of a year."""
    return F.when(
        ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0), F.lit(366)
    ).otherwise(F.lit(365))


def days_in_decade(decade: Column) -> Column:
    """Calendar days from 1 January of ``decade`` to 31 December nine years later."""
    start = F.make_date(decade, F.lit(1), F.lit(1))
    end = F.make_date(decade + 10, F.lit(1), F.lit(1))
    return F.datediff(end, start)


def day_end_epoch(day: Column) -> Column:
    """Seconds since the epoch of midnight UTC after ``day``, whatever the session zone."""
    return (F.unix_date(day).cast("long") + 1) * 86400
