"""Jobs that clean raw observations and report on the cleaned series.

Each job takes a session and the folder holding the stored tables, and returns
a lazy DataFrame. Jobs that hand a table to a later stage write it under the
session's checkpoint folder and read it back, as a separate stage would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import cleaning, extremes
from isotherm.session import cut_lineage, scratch_path
from isotherm.sinks import writers
from isotherm.sources.tables import read_daily_temp, read_weather_stations


def cleaned_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned observations of ``daily_temp``, computed in one plan."""
    return cleaning.clean_observations(read_daily_temp(spark, data_dir))


def stored_cleaned_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned observations written to a table partitioned by element and read back."""
    path = scratch_path(spark, "cleaned")
    writers.write_cleaned(cleaned_observations(spark, data_dir), path)
    return writers.read_cleaned(spark, path)


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw observations to cleaned ones: sentinel to missing, global element fill, degrees, dates."""
    return cleaned_observations(spark, data_dir)


def element_global_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every element's non-missing raw values, with counts of present and missing values."""
    return cleaning.element_global_means(read_daily_temp(spark, data_dir))


def impute_by_station_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning with per station, element and calendar-month fills."""
    return cleaning.impute_by_station_month(read_daily_temp(spark, data_dir))


def station_series(spark: SparkSession, data_dir: str, staid: int = 1) -> DataFrame:
    """The full cleaned series of one station, in day order."""
    return cleaning.station_series(cleaned_observations(spark, data_dir), staid)


def export_station_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write raw observations as one CSV folder per element and station and return what was written.

    The returned rows are read back from the written files.
    """
    path = out_dir or scratch_path(spark, "station_csv")
    writers.export_station_csv(read_daily_temp(spark, data_dir), path)
    return writers.read_station_csv(spark, path)


def station_spread_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stations ranked by the spread between record valid low and high (one scan of ``daily_temp``)."""
    return extremes.rank_spread(extremes.station_spread_from_raw(read_daily_temp(spark, data_dir)))


def top5_temperature_changes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` stations with the widest spread, read from the stored cleaned table."""
    return extremes.top_k_stations(stored_cleaned_observations(spark, data_dir), k)


def top5_station_detail(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Valid daily ``TN`` and ``TX`` rows of the ``k`` top-spread stations."""
    cleaned = stored_cleaned_observations(spark, data_dir)
    return extremes.top_station_detail(cleaned, extremes.top_k_stations(cleaned, k))


def top5_report(spark: SparkSession, data_dir: str, out_dir: str, k: int = 5) -> DataFrame:
    """Rank, then export the labelled summary CSV and the per-station detail CSVs under ``out_dir``.

    No summary file and no detail folder are written when no station qualifies.
    Returns the ranking.
    """
    cleaned = stored_cleaned_observations(spark, data_dir)
    top = cut_lineage(extremes.top_k_stations(cleaned, k))
    if writers.export_summary(top, f"{out_dir}/summary"):
        writers.export_detail(extremes.top_station_detail(cleaned, top), f"{out_dir}/detail")
    return top


def reported_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five stations with the widest spread, after their summary and detail CSVs were written to the checkpoint folder."""
    return top5_report(spark, data_dir, scratch_path(spark, "top5"))


def country_spread_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries ranked by the widest station spread found in them."""
    ranking = extremes.station_spread_from_raw(read_daily_temp(spark, data_dir))
    return extremes.country_spread_ranking(ranking, read_weather_stations(spark, data_dir))
