"""Climate statistics jobs over valid readings of ``daily_temp``.

A valid reading has quality 0, a value that is neither NULL nor the missing
sentinel, and a real calendar day. The day value of a station, element and day
is the mean of its valid readings over all sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import approx, daily, outliers, trends
from isotherm.operators.aggregates import day_values, valid_readings
from isotherm.sources.tables import read_daily_temp, read_weather_stations


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_values(read_daily_temp(spark, data_dir))


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_readings(read_daily_temp(spark, data_dir))


def _annual(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.annual_means(_days(spark, data_dir))


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean of day values per station and element, with the number of days."""
    return daily.monthly_means(_days(spark, data_dir))


def climate_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly 1991-2020 climate normals per station and element."""
    return daily.climate_normals(daily.monthly_means(_days(spark, data_dir)))


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station day's departure from its monthly climate normal."""
    days = _days(spark, data_dir)
    return daily.daily_anomalies(days, daily.climate_normals(daily.monthly_means(days)))


def climate_indices_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly frost, icing, summer-day and tropical-night counts per station."""
    return daily.climate_indices_yearly(_days(spark, data_dir))


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly growing and heating degree days per station."""
    return daily.degree_days(_days(spark, data_dir))


def diurnal_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily temperature range per station and month."""
    return daily.diurnal_temperature_range(_days(spark, data_dir))


def heat_wave_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more consecutive days at 30 °C or more."""
    return daily.heat_wave_spells(_days(spark, data_dir))


def record_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each station's record low and high of every element occurred."""
    return daily.record_dates(_valid(spark, data_dir))


def hottest_days_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` hottest days of every station, ranked with ties."""
    return daily.hottest_days_top_k(_days(spark, data_dir), k)


def rolling_30day_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-day mean for every station, element and day with a value."""
    return daily.rolling_mean(_days(spark, data_dir), 30)


def day_to_day_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of daily mean temperature of 10 °C or more from one day to the next."""
    return daily.day_to_day_jumps(_days(spark, data_dir))


def decadal_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per station, element and decade, with coverage."""
    return daily.decadal_means(_days(spark, data_dir))


def element_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days whose minimum, mean and maximum contradict each other."""
    return daily.element_consistency_check(_days(spark, data_dir))


def station_yearly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual minimum, mean and maximum temperature side by side per station and year."""
    return daily.station_yearly_pivot(_annual(spark, data_dir))


def station_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares warming trend per station and element, in degrees per decade."""
    return trends.warming_trend(_annual(spark, data_dir))


def warming_trend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station warming trends rolled up per country and element."""
    return trends.warming_trend_by_country(
        trends.warming_trend(_annual(spark, data_dir)), read_weather_stations(spark, data_dir)
    )


def sen_slope_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median pairwise slope and Mann-Kendall score per station and element."""
    return trends.sen_slope_trend(_annual(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each annual mean beside the previous kept year's, with the change."""
    return trends.year_over_year_change(_annual(spark, data_dir))


def top_change_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five years whose network mean changed most from the year before."""
    return trends.top_change_years(_annual(spark, data_dir))


def break_detection_snht(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most likely break in each station's annual mean temperature series."""
    return trends.break_detection_snht(_annual(spark, data_dir))


def seasonal_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares annual cycle per station and element."""
    return trends.seasonal_cycle_fit(_days(spark, data_dir))


def outlier_zscore_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings more than five standard deviations from their station-month mean."""
    return outliers.zscore_flags(_valid(spark, data_dir))


def iterative_outlier_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings removed by repeated four-sigma clipping within station-month groups."""
    return outliers.iterative_outlier_removal(_valid(spark, data_dir))


def approx_station_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per station and element."""
    return approx.station_percentiles(_valid(spark, data_dir))


def approx_distinct_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct station-days per element and year."""
    return approx.distinct_station_days(read_daily_temp(spark, data_dir))


def approx_heavy_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations holding at least one percent of all rows."""
    return approx.heavy_stations(read_daily_temp(spark, data_dir))
