"""Table schemas and the fixed vocabulary of daily temperature series.

Temperatures arrive in tenths of a degree Celsius. Three elements share one
table shape: daily minimum ``TN``, daily mean ``TG`` and daily maximum ``TX``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Element codes: daily minimum, mean and maximum temperature.
TN, TG, TX = "TN", "TG", "TX"
ELEMENTS = (TN, TG, TX)

# Quality codes of a delivered value: valid, suspect, missing.
Q_VALID, Q_SUSPECT, Q_MISSING = 0, 1, 9
QUALITY_CODES = (Q_VALID, Q_SUSPECT, Q_MISSING)

# The value that stands for "no measurement" in the raw series.
SENTINEL = -9999

# Plausible range of a raw value in tenths of a degree (-90.0 to 60.0 °C).
MIN_PLAUSIBLE_TENTHS = -900
MAX_PLAUSIBLE_TENTHS = 600

# Raw observations as delivered: one row per element, station, source and day.
DAILY_TEMP = T.StructType(
    [
        T.StructField("staid", T.LongType()),
        T.StructField("souid", T.LongType()),
        T.StructField("element", T.StringType()),
        T.StructField("date", T.IntegerType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("quality", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# The station list, as parsed from the fixed-width station file.
WEATHER_STATIONS = T.StructType(
    [
        T.StructField("staid", T.LongType()),
        T.StructField("staname", T.StringType()),
        T.StructField("cn", T.StringType()),
        T.StructField("lat", T.StringType()),
        T.StructField("lon", T.StringType()),
        T.StructField("hght", T.IntegerType()),
        T.StructField("start_year", T.IntegerType()),
        T.StructField("stop_year", T.IntegerType()),
        T.StructField("source", T.StringType()),
    ]
)

# Delivered ZIP archives, as a binary file listing returns them.
ARCHIVE_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Cleaned observations: missing values filled, tenths turned into degrees.
CLEANED = T.StructType(
    [
        T.StructField("element", T.StringType()),
        T.StructField("staid", T.LongType()),
        T.StructField("souid", T.LongType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("temp_c", T.DoubleType()),
        T.StructField("quality", T.IntegerType()),
        T.StructField("value_tenths", T.IntegerType()),
    ]
)

# Yearly means as stored per station folder (element and staid live in the path).
YEARLY_STORED = T.StructType(
    [
        T.StructField("souid", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("temp_c", T.DoubleType()),
        T.StructField("quality", T.IntegerType()),
        T.StructField("element", T.StringType()),
        T.StructField("staid", T.LongType()),
    ]
)

# Raw observations as written to per-station CSV files.
RAW_CSV = T.StructType(
    [
        T.StructField("souid", T.LongType()),
        T.StructField("date", T.IntegerType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("quality", T.IntegerType()),
        T.StructField("element", T.StringType()),
        T.StructField("staid", T.LongType()),
    ]
)

# Display labels of the top-spread summary export.
SUMMARY_LABELS = {
    "staid": "Station ID",
    "min_temp": "Minimum Temperature",
    "max_temp": "Maximum Temperature",
    "temp_change": "Temperature Change",
}

# Lines before the header of a station series file and of the station list file.
SERIES_PREAMBLE_LINES = 20
STATION_LIST_PREAMBLE_LINES = 17

# Mean Earth radius used for great-circle distances.
EARTH_RADIUS_KM = 6371.0
