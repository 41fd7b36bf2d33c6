"""Column functions for temperature values.

Means are taken over integer tenths so that the result does not depend on the
order in which partitions are summed. Where a mean is taken over values that are
themselves means (day values from several sources, monthly means), each value is
held as a fixed-point integer of ``FIXED_SCALE`` units per tenth of a degree
before it is summed; the sum is exact and the final division is done once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.functions.dates import parse_date_key
from isotherm.schema import Q_VALID, SENTINEL

# Fixed-point units per tenth of a degree (one unit is 1e-7 °C).
FIXED_SCALE = 1_000_000
# Fixed-point units per degree Celsius.
FIXED_PER_DEGREE = 10 * FIXED_SCALE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_sentinel(value: Column | str, sentinel: int = SENTINEL) -> Column:
    """The raw value, with the missing-value sentinel turned into NULL."""
    return F.nullif(_col(value), F.lit(sentinel))


def scale_tenths(tenths: Column | str) -> Column:
    """Tenths of a degree to degrees Celsius, as a double."""
    return _col(tenths).cast("double") / 10.0


def is_valid_reading(
    value: Column | str = "value",
    quality: Column | str = "quality",
    date: Column | str = "date",
    date_parsed: Column | str | None = None,
) -> Column:
    """A usable reading: quality 0, a real value and a real calendar day.

    Pass ``date_parsed`` when the day has already been parsed, so it is not
    parsed twice.
    """
    v, q = _col(value), _col(quality)
    day = _col(date_parsed) if date_parsed is not None else parse_date_key(_col(date))
    return (q == Q_VALID) & v.isNotNull() & (v != SENTINEL) & day.isNotNull()


def to_fixed(total: Column, count: Column) -> Column:
    """``total / count`` tenths as a rounded fixed-point integer."""
    return F.floor(total.cast("double") * FIXED_SCALE / count + 0.5)


def fixed_mean(fixed_total: Column, count: Column) -> Column:
    """Mean in degrees from an exact sum of fixed-point values and a count."""
    return fixed_total.cast("double") / count / FIXED_PER_DEGREE
