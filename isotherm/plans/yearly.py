"""Jobs for yearly means and the chart tables built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.geo import strip_space
from isotherm.operators import spatial, yearly
from isotherm.operators.aggregates import exact_avg
from isotherm.operators.joins import join_measured
from isotherm.session import scratch_path
from isotherm.sinks import writers
from isotherm.sources.tables import read_daily_temp, read_weather_stations


def yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cleaned temperature per element, station, source and year (one scan of ``daily_temp``)."""
    return yearly.yearly_means_from_raw(read_daily_temp(spark, data_dir))


def stored_yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means written with one folder per element and station, then read back."""
    path = scratch_path(spark, "yearly")
    writers.write_yearly(yearly_means(spark, data_dir), path)
    return writers.read_yearly(spark, path)


def yearly_means_merged_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means per element, station and year over all sources together (one scan of ``daily_temp``)."""
    return yearly.merged_sources_from_raw(read_daily_temp(spark, data_dir))


def trend_line_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per element and station, its earliest yearly mean, for the trend line chart."""
    return yearly.trend_line_data(stored_yearly_means(spark, data_dir))


def change_bar_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the range of its yearly means of daily mean temperature, for the bar chart."""
    return yearly.change_bar_data(stored_yearly_means(spark, data_dir))


def heatmap_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weighted point per yearly mean-temperature row, for the heat map."""
    with_range = yearly.with_station_range(
        stored_yearly_means(spark, data_dir).where(F.col("element") == "TG")
    )
    return spatial.heatmap_data(with_range, read_weather_stations(spark, data_dir))


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed heat-map weights per one-degree cell."""
    return spatial.density_grid(heatmap_data(spark, data_dir))


def yearly_means_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means rolled up by country and year, with all-year, all-country and grand totals.

    One aggregation over grouping sets computes every level in a single pass.
    """
    means = yearly.yearly_means_from_raw(read_daily_temp(spark, data_dir)).where(
        F.col("year").isNotNull() & F.col("temp_c").isNotNull()
    )
    countries = read_weather_stations(spark, data_dir).select(
        "staid", F.upper(strip_space(F.col("cn"))).alias("country")
    )
    joined = join_measured(means, countries, "staid", "inner")
    return joined.groupingSets(
        [["element", "country", "year"], ["element", "country"], ["element", "year"], ["element"]],
        "element",
        "country",
        "year",
    ).agg(
        exact_avg("temp_c").alias("temp_c"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("staid").alias("stations"),
    )
