"""Order-independent aggregates and the day values most analyses start from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.dates import parse_date_key
from isotherm.functions.temperature import is_valid_reading, to_fixed

# Grid of ``exact_avg`` and ``exact_sum``: values are rounded to 1e-9 before summing.
DEGREE_SCALE = 1_000_000_000


def _fixed(c: Column | str) -> Column:
    """The value on the 1e-9 grid as an exact decimal integer, so sums cannot overflow."""
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(c * DEGREE_SCALE + 0.5).cast("decimal(38,0)")


def exact_sum(c: Column | str) -> Column:
    """Sum of a double column on a 1e-9 grid; the same whatever the order of the rows."""
    return F.sum(_fixed(c)).cast("double") / DEGREE_SCALE


def exact_avg(c: Column | str) -> Column:
    """Mean of a double column on a 1e-9 grid; the same whatever the order of the rows."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(c) > 0, F.sum(_fixed(c)).cast("double") / F.count(c) / DEGREE_SCALE)


def exact_stddev(c: Column | str) -> Column:
    """Sample standard deviation of a double column on a 1e-9 grid, from exact integer sums."""
    x = _fixed(c)
    n = F.count(c if not isinstance(c, str) else F.col(c)).cast("decimal(38,0)")
    s1, s2 = F.sum(x), F.sum(x * x)
    spread = (n * s2 - s1 * s1).cast("double")
    return F.when(n > 1, F.sqrt(spread / (n.cast("double") * (n.cast("double") - 1))) / DEGREE_SCALE)


def exact_linear_fit(x: Column | str, y: Column | str, at: float) -> tuple[Column, Column]:
    """Least-squares slope of ``y`` on integer ``x`` and the fitted ``y`` at ``x = at``.

    ``y`` is held on a 1e-9 grid and every sum of products is an exact decimal
    integer, so the fit does not depend on the order in which rows are combined.
    """
    xc = (F.col(x) if isinstance(x, str) else x).cast("decimal(38,0)")
    yc = _fixed(y)
    n = F.count(F.lit(1)).cast("decimal(38,0)")
    sx, sy, sxy, sxx = F.sum(xc), F.sum(yc), F.sum(xc * yc), F.sum(xc * xc)
    num = (n * sxy - sx * sy).cast("double")
    den = (n * sxx - sx * sx).cast("double")
    slope = F.when(den != 0, num / den / DEGREE_SCALE)
    mean_x = sx.cast("double") / n.cast("double")
    mean_y = sy.cast("double") / n.cast("double") / DEGREE_SCALE
    return slope, mean_y + slope * (F.lit(float(at)) - mean_x)


def exact_correlation(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation from exact integer sums on a 1e-9 grid; NULL when either series is constant.

    Products of the two spreads could exceed the exact range, so each spread is
    converted to double and square-rooted separately.
    """
    xs, ys = _fixed(x), _fixed(y)
    n = F.count(F.lit(1)).cast("decimal(38,0)")
    sx, sy = F.sum(xs), F.sum(ys)
    spread_x = n * F.sum(xs * xs) - sx * sx
    spread_y = n * F.sum(ys * ys) - sy * sy
    co = (n * F.sum(xs * ys) - sx * sy).cast("double")
    return F.when(
        (spread_x > 0) & (spread_y > 0),
        co / (F.sqrt(spread_x.cast("double")) * F.sqrt(spread_y.cast("double"))),
    )


def valid_readings(raw: DataFrame) -> DataFrame:
    """Usable readings: quality 0, a real value and a real day; repeats are kept.

    Adds ``obs_date`` and ``temp_c`` (degrees).
    """
    dated = raw.withColumn("obs_date", parse_date_key("date"))
    return dated.where(is_valid_reading(date_parsed="obs_date")).withColumn("temp_c", F.col("value") / 10.0)


def day_values(raw: DataFrame) -> DataFrame:
    """One value per station, element and day: the mean of its valid readings over all sources.

    Columns: ``staid, element, obs_date, temp_c`` (degrees), ``day_fixed``
    (the same value as a fixed-point integer of 1e-7 °C, for exact means),
    ``readings``. A station-element series holds at most one row per calendar
    day, so windows over it stay small however many sources a station has.
    """
    dated = raw.select("staid", "element", "value", "quality", parse_date_key("date").alias("obs_date"))
    return (
        dated.where(is_valid_reading(date_parsed="obs_date"))
        .groupBy("staid", "element", "obs_date")
        .agg(F.sum("value").alias("_sum"), F.count(F.lit(1)).alias("readings"))
        .select(
            "staid",
            "element",
            "obs_date",
            (F.col("_sum").cast("double") / F.col("readings") / 10.0).alias("temp_c"),
            to_fixed(F.col("_sum"), F.col("readings")).cast("long").alias("day_fixed"),
            "readings",
        )
    )
