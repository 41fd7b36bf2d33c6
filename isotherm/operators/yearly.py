"""Yearly means of cleaned observations and the chart tables built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.dates import parse_date_key
from isotherm.functions.temperature import null_sentinel
from isotherm.operators.joins import inline_map, join_measured
from isotherm.schema import TG
from isotherm.session import cut_lineage


def _exact_cleaned_mean() -> Column:
    """Mean of ``temp_c`` over a group of cleaned rows, independent of summation order.

    Observed values are summed as integer tenths; every filled gap of the group
    carries the same element fill, recovered from its ``temp_c``.
    """
    observed = F.coalesce(F.sum("value_tenths"), F.lit(0))
    filled_n = F.count("temp_c") - F.count("value_tenths")
    fill_tenths = F.max(F.when(F.col("value_tenths").isNull(), F.col("temp_c"))) * 10.0
    total = F.when(filled_n > 0, observed + filled_n * fill_tenths).otherwise(observed.cast("double"))
    return F.when(F.count("temp_c") > 0, total / F.count("temp_c") / 10.0)


def yearly_means(cleaned: DataFrame) -> DataFrame:
    """Mean ``temp_c`` per element, station, source and calendar year.

    Every cleaned row counts: filled gaps, suspect values and repeats. Rows
    without a date form the group with NULL year. The result is stamped with
    quality 0. Sources are never merged.
    """
    return (
        cleaned.groupBy("element", "staid", "souid", F.year("obs_date").alias("year"))
        .agg(_exact_cleaned_mean().alias("temp_c"))
        .withColumn("quality", F.lit(0))
    )


def yearly_sums(raw: DataFrame) -> DataFrame:
    """One scan of raw observations reduced to sums per element, station, source and year.

    ``_sum`` and ``_present`` cover non-missing values, ``_rows`` every row. The
    table is stored once: the element fills and the yearly means are both
    computed from it, so the raw table is read a single time. Its size is
    bounded by stations x sources x years, not by the number of days.
    """
    v = null_sentinel("value")
    return cut_lineage(
        raw.groupBy("element", "staid", "souid", F.year(parse_date_key("date")).alias("year")).agg(
            F.sum(v).alias("_sum"), F.count(v).alias("_present"), F.count(F.lit(1)).alias("_rows")
        )
    )


def _with_fill_tenths(sums: DataFrame) -> DataFrame:
    """Attach ``_fill_t``: the element fill as it appears in cleaned rows, back in tenths.

    The fill is the mean of every non-missing value of the element; a cleaned
    gap holds ``fill / 10`` degrees, and multiplying that by ten again gives the
    exact double the cleaned-table path sums.
    """
    fills = sums.groupBy("element").agg(
        F.when(F.sum("_present") > 0, F.sum("_sum").cast("double") / F.sum("_present")).alias("_fill")
    )
    lookup = inline_map(fills, "element", "_fill")
    if lookup is not None:
        fill = lookup[F.col("element")]
        return sums.withColumn("_fill_t", (fill / 10.0) * 10.0)
    joined = join_measured(sums, fills, "element", "left")
    return joined.withColumn("_fill_t", (F.col("_fill") / 10.0) * 10.0).drop("_fill")


def _mean_from_sums(total: Column, present: Column, rows: Column, fill_t: Column) -> Column:
    """The cleaned-row mean of a group from its sums; gaps count only when a fill exists."""
    missing = rows - present
    counted = F.when(fill_t.isNotNull(), rows).otherwise(present)
    observed = F.coalesce(total, F.lit(0))
    summed = F.when(fill_t.isNotNull() & (missing > 0), observed + missing * fill_t).otherwise(observed.cast("double"))
    return F.when(counted > 0, summed / counted / 10.0)


def yearly_means_from_raw(raw: DataFrame) -> DataFrame:
    """``yearly_means(clean_observations(raw))`` computed with a single scan of ``raw``."""
    sums = _with_fill_tenths(yearly_sums(raw))
    return sums.select(
        "element",
        "staid",
        "souid",
        "year",
        _mean_from_sums(F.col("_sum"), F.col("_present"), F.col("_rows"), F.col("_fill_t")).alias("temp_c"),
        F.lit(0).alias("quality"),
    )


def merged_sources_from_raw(raw: DataFrame) -> DataFrame:
    """``yearly_means_merged_sources(clean_observations(raw))`` computed with a single scan of ``raw``.

    Each source of a station-year is one row of the per-source sums, so the
    number of sources is a plain count.
    """
    sums = _with_fill_tenths(yearly_sums(raw))
    merged = sums.groupBy("element", "staid", "year").agg(
        F.sum("_sum").alias("_sum"),
        F.sum("_present").alias("_present"),
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("sources"),
        F.first("_fill_t").alias("_fill_t"),
    )
    return merged.select(
        "element",
        "staid",
        "year",
        _mean_from_sums(F.col("_sum"), F.col("_present"), F.col("rows"), F.col("_fill_t")).alias("temp_c"),
        "rows",
        "sources",
        F.lit(0).alias("quality"),
    )


def yearly_means_merged_sources(cleaned: DataFrame) -> DataFrame:
    """Yearly means per element, station and year with all sources merged, each row weighing one."""
    return (
        cleaned.groupBy("element", "staid", F.year("obs_date").alias("year"))
        .agg(
            _exact_cleaned_mean().alias("temp_c"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("souid").alias("sources"),
        )
        .withColumn("quality", F.lit(0))
    )


def first_per_station(yearly: DataFrame) -> DataFrame:
    """Per element and station, the yearly row with the lowest year, ties by lowest source."""
    order = F.struct("year", "souid")
    return (
        yearly.where(F.col("year").isNotNull())
        .groupBy("element", "staid")
        .agg(F.min_by(F.struct("year", "temp_c"), order).alias("_first"))
        .select("element", "staid", "_first.year", "_first.temp_c")
    )


def trend_line_data(yearly: DataFrame) -> DataFrame:
    """One (year, mean) point per element and station: its earliest yearly mean."""
    return first_per_station(yearly)


def sort_by_year(yearly: DataFrame) -> DataFrame:
    """Yearly rows in year order, then station and source."""
    return yearly.orderBy("year", "staid", "souid")


def yearly_mean_range(yearly: DataFrame, element: str = TG) -> DataFrame:
    """Per station, the highest minus the lowest yearly mean of ``element``; NULL means ignored."""
    return (
        yearly.where((F.col("element") == element) & F.col("temp_c").isNotNull())
        .groupBy("staid")
        .agg((F.max("temp_c") - F.min("temp_c")).alias("temp_range"))
    )


def change_bar_data(yearly: DataFrame) -> DataFrame:
    """Per station, the range between its warmest and coldest yearly mean of daily mean temperature."""
    return yearly_mean_range(yearly, TG)


def with_station_range(yearly: DataFrame) -> DataFrame:
    """Each yearly row with its station's range of yearly means attached.

    The window holds one station's yearly rows, bounded by its sources times its
    years, so a station with many daily rows does not make a large window.
    """
    w = Window.partitionBy("staid")
    return yearly.withColumn("temp_range", F.max("temp_c").over(w) - F.min("temp_c").over(w))
