"""Single cleaning, ranking and chart steps run on their own over the stored tables.

The composite jobs chain these steps; running one alone shows its effect on
the whole table and lets it be checked in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.dates import parse_date_key as parse_key
from isotherm.functions.geo import dms_to_degrees as dms
from isotherm.functions.temperature import null_sentinel, scale_tenths as tenths_to_c
from isotherm.operators import cleaning, extremes, spatial, yearly
from isotherm.plans import observations as _observations
from isotherm.plans import yearly as _yearly
from isotherm.plans.observations import cleaned_observations, stored_cleaned_observations
from isotherm.plans.yearly import stored_yearly_means
from isotherm.session import scratch_path
from isotherm.sinks import writers
from isotherm.sources import archives as arc
from isotherm.sources.tables import read_archive_files, read_daily_temp, read_series_csv, read_weather_stations


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with the missing sentinel turned into NULL, whatever the quality code."""
    raw = read_daily_temp(spark, data_dir)
    return raw.select("element", "staid", "souid", "date", null_sentinel("value").alias("value"), "quality")


def scale_tenths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values in degrees Celsius (the sentinel stays missing)."""
    raw = read_daily_temp(spark, data_dir)
    return raw.select("element", "staid", "souid", "date", tenths_to_c(null_sentinel("value")).alias("temp_c"))


def parse_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct day key with its strict calendar date (NULL when impossible)."""
    keys = read_daily_temp(spark, data_dir).select("date").distinct()
    return keys.select("date", parse_key("date").alias("obs_date"))


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows per element and calendar year of their day (NULL day: NULL year)."""
    cleaned = cleaned_observations(spark, data_dir)
    return cleaned.groupBy("element", F.year("obs_date").alias("year")).agg(F.count(F.lit(1)).alias("rows"))


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap fill of every element: the mean of its non-missing values, in degrees."""
    means = cleaning.element_global_means(read_daily_temp(spark, data_dir))
    return means.select("element", (F.col("mean_tenths") / 10.0).alias("fill_c"))


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows whose value was missing, with the element fill they receive."""
    cleaned = cleaned_observations(spark, data_dir)
    return cleaned.where(F.col("value_tenths").isNull()).select("element", "staid", "souid", "obs_date", "temp_c", "quality")


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station, source and quality as integers; values that do not convert become NULL."""
    raw = read_daily_temp(spark, data_dir)
    return cleaning.cast_columns(
        raw.select("element", "staid", "souid", "quality"), {"staid": "int", "souid": "int", "quality": "int"}
    )


def filter_valid_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows flagged valid (quality 0), gaps flagged valid included."""
    return cleaning.keep_quality(cleaned_observations(spark, data_dir), (0,)).drop("value_tenths")


def filter_station(spark: SparkSession, data_dir: str, staid: int = 1) -> DataFrame:
    """Cleaned rows of one station (default 1), every element, source and quality."""
    return cleaning.keep_stations(cleaned_observations(spark, data_dir), [staid])


def station_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest valid daily minimum of every station."""
    return extremes.station_min(cleaned_observations(spark, data_dir))


def station_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest valid daily maximum of every station."""
    return extremes.station_max(cleaned_observations(spark, data_dir))


def join_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with both a valid record low and a valid record high."""
    cleaned = cleaned_observations(spark, data_dir)
    return extremes.join_extremes(extremes.station_min(cleaned), extremes.station_max(cleaned))


def temperature_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record high minus record low per station (one scan of ``daily_temp``)."""
    return extremes.station_spread_from_raw(read_daily_temp(spark, data_dir))


def yearly_mean_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the range of its TG yearly means (computed in one plan)."""
    return yearly.yearly_mean_range(yearly.yearly_means(cleaned_observations(spark, data_dir)))


def range_over_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly TG rows with their station's range of yearly means attached."""
    means = yearly.yearly_means(cleaned_observations(spark, data_dir)).where(F.col("element") == "TG")
    return yearly.with_station_range(means).drop("quality")


def sort_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means in year order, then station and source."""
    return yearly.sort_by_year(yearly.yearly_means(cleaned_observations(spark, data_dir)))


def dms_to_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station coordinates as decimal degrees, signed and as older charts read them."""
    stations = read_weather_stations(spark, data_dir)
    return stations.select(
        "staid",
        dms("lat").alias("lat_deg"),
        dms("lon").alias("lon_deg"),
        dms("lat", signed=False).alias("lat_unsigned"),
        dms("lon", signed=False).alias("lon_unsigned"),
    )


def attach_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means with their station's coordinates; unknown stations keep NULLs."""
    means = yearly.yearly_means(cleaned_observations(spark, data_dir))
    return spatial.attach_coordinates(means, read_weather_stations(spark, data_dir))


def skip_preamble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every station series file after its 20-line preamble."""
    return arc.series_lines(arc.archive_members(read_archive_files(spark, data_dir)))


def scan_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station listing line of the mean-temperature archives, before de-duplication."""
    rows = arc.station_list_rows(arc.archive_members(read_archive_files(spark, data_dir)))
    return rows.select("path", "line_no", "staid", "staname", "cn", "lat", "lon", "hght")


def union_station_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table read back element by element and unioned by column name."""
    path = scratch_path(spark, "cleaned_by_element")
    writers.write_cleaned(cleaned_observations(spark, data_dir), path)
    parts = [writers.read_cleaned(spark, path).where(F.col("element") == e) for e in ("TN", "TG", "TX")]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part, allowMissingColumns=True)
    return result


def write_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table written as CSV by element and read back with its declared schema."""
    path = scratch_path(spark, "cleaned_csv")
    writers.write_cleaned(cleaned_observations(spark, data_dir), path, fmt="csv")
    return writers.read_cleaned(spark, path, fmt="csv")


def scan_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid TN and TX rows scanned from a cleaned CSV table, as the ranking reads them."""
    cleaned = write_cleaned_csv(spark, data_dir)
    return cleaned.where(F.col("element").isin("TN", "TX") & (F.col("quality") == 0)).drop("value_tenths")


def write_yearly_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means written with one folder per element and station and read back."""
    return stored_yearly_means(spark, data_dir)


def scan_partitioned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means written as CSV with one folder per station, read back with the station from the path."""
    path = scratch_path(spark, "yearly_csv")
    writers.write_yearly(yearly.yearly_means(cleaned_observations(spark, data_dir)), path, fmt="csv")
    return writers.read_yearly(spark, path, fmt="csv")


def write_station_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows written as one CSV folder per element and station, read back."""
    path = scratch_path(spark, "station_csv")
    writers.export_station_csv(read_daily_temp(spark, data_dir), path)
    return writers.read_station_csv(spark, path)


def scan_observations_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows scanned from per-station CSV files, the element and station taken from the folders."""
    return write_station_csv(spark, data_dir)


def write_series_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series files of the delivered archives written as one CSV per element and station, scanned back.

    The files keep each series' padded header and lines as delivered; the scan
    ignores padding and trims the header names.
    """
    path = scratch_path(spark, "series_csv")
    writers.write_series_files(arc.series_file_lines(read_archive_files(spark, data_dir)), path)
    return read_series_csv(spark, path)


def trim_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header names of the station listings with surrounding white space removed, one row per listing file."""
    members = arc.archive_members(read_archive_files(spark, data_dir))
    listing = members.where(F.regexp_extract("member", r"[^/]*$", 0) == "stations.txt")
    header = arc.numbered_lines(listing).where(F.col("line_no") == 18)
    names = F.split(F.col("line"), ",", -1)
    return header.select(
        "path",
        "member",
        names.alias("raw_names"),
        F.transform(names, lambda n: F.regexp_replace(n, r"^\s+|\s+$", "")).alias("names"),
    )


def export_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled top-five summary written as one CSV file and read back."""
    path = scratch_path(spark, "summary")
    top = extremes.top_k_stations(stored_cleaned_observations(spark, data_dir), 5)
    writers.export_summary(top, path)
    schema = "`Station ID` bigint, `Minimum Temperature` double, `Maximum Temperature` double, `Temperature Change` double"
    try:
        return spark.read.schema(schema).option("header", True).csv(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-five ranking with its display labels."""
    return writers.with_labels(extremes.top_k_stations(cleaned_observations(spark, data_dir), 5))


def export_station_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-five detail rows written as CSV per station and element, read back."""
    path = scratch_path(spark, "detail")
    cleaned = stored_cleaned_observations(spark, data_dir)
    writers.export_detail(extremes.top_station_detail(cleaned, extremes.top_k_stations(cleaned, 5)), path)
    schema = "souid bigint, obs_date date, temp_c double, quality int, staid bigint, element string"
    try:
        read = spark.read.schema(schema).option("header", True).option("basePath", path).csv(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        read = spark.createDataFrame([], schema)
    return read.select("element", "staid", "souid", "obs_date", "temp_c", "quality")


# Steps whose whole-table form is already a job of its own.
sort_by_spread = _observations.station_spread_ranking
top_k_stations = _observations.top5_temperature_changes
top_station_detail = _observations.top5_station_detail
yearly_mean = _yearly.yearly_means
stamp_quality = _yearly.yearly_means
first_per_station = _yearly.trend_line_data
