"""Readers of the stored tables, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.schema import ARCHIVE_FILES, DAILY_TEMP, ELEMENTS, WEATHER_STATIONS


def trim_column_names(df: DataFrame) -> DataFrame:
    """The same frame with white space stripped from every column name."""
    return df.toDF(*[c.strip() for c in df.columns])


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


SPLIT_CONF = "spark.sql.files.maxPartitionBytes"
# A stored observation takes about four bytes, so this is some four million rows.
SPLIT_BYTES = 16 * 1024 * 1024


# Stored bytes whose rows, about a million, one task should group, join or sort after a shuffle.
TASK_BYTES = 4 * 1024 * 1024
# Shuffle partitions of batch queries before small ones are joined together, and how many should be left then.
PARTITION_CONFS = ("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.adaptive.coalescePartitions.minPartitionNum")


def _read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Observations in pieces of at most ``SPLIT_BYTES``, shuffled into more partitions the longer the table is.

    A task that groups a piece by day holds about as many groups as the piece has rows,
    and so does a task that groups a partition. The session keeps both limits from then on.
    """
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() > SPLIT_BYTES:
        spark.conf.set(SPLIT_CONF, SPLIT_BYTES)
    rows = spark.read.schema(DAILY_TEMP).parquet(path)
    stored_bytes = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    wanted = -(-stored_bytes // TASK_BYTES)
    for name, usual in zip(PARTITION_CONFS, (int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism), strict=True):
        if wanted > int(spark.conf.get(name, None) or usual):
            spark.conf.set(name, wanted)
    return rows


def read_daily_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw daily observations (``daily_temp``) stored under ``data_dir``."""
    return _read_observations(spark, _table_path(data_dir, "daily_temp"))


def read_weather_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station list (``weather_stations``) stored under ``data_dir``."""
    return spark.read.schema(WEATHER_STATIONS).parquet(_table_path(data_dir, "weather_stations"))


def read_all_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw daily observations of our own and the partner network (``partner_temp``) together."""
    partner = _read_observations(spark, _table_path(data_dir, "partner_temp"))
    return read_daily_temp(spark, data_dir).unionByName(partner)


def read_all_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both networks' station lists; a station in both is taken from ``weather_stations``."""
    own = read_weather_stations(spark, data_dir)
    partner = spark.read.schema(WEATHER_STATIONS).parquet(_table_path(data_dir, "partner_stations"))
    return own.unionByName(partner.join(own.select("staid"), "staid", "left_anti"))


def read_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered ZIP archives (``archive_files``) stored under ``data_dir``."""
    return spark.read.schema(ARCHIVE_FILES).parquet(_table_path(data_dir, "archive_files"))


def read_series_csv(spark: SparkSession, path: str, elements: tuple[str, ...] = ELEMENTS) -> DataFrame:
    """Raw observations from per-station series CSV files under ``path/element=<E>/station=<id>/``.

    Each file has a header such as ``STAID, SOUID,    DATE,   TX, Q_TX`` and
    space-padded fields. Padding is ignored, header names are trimmed, and the
    element's own value and quality columns become ``value`` and ``quality``.
    The station id is the file's own ``STAID`` field. Values that are not
    integers read as NULL.
    """
    parts = []
    for element in elements:
        folder = f"{path.rstrip('/')}/element={element}"
        try:
            df = (
                spark.read.option("header", True)
                .option("ignoreLeadingWhiteSpace", True)
                .option("ignoreTrailingWhiteSpace", True)
                .option("basePath", path)
                .csv(folder)
            )
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            continue
        df = trim_column_names(df)
        parts.append(
            df.select(
                F.lit(element).alias("element"),
                F.col("STAID").try_cast("bigint").alias("staid"),
                F.col("SOUID").try_cast("bigint").alias("souid"),
                F.col("DATE").try_cast("int").alias("date"),
                F.col(element).try_cast("int").alias("value"),
                F.col(f"Q_{element}").try_cast("int").alias("quality"),
            )
        )
    if not parts:
        return spark.createDataFrame([], "element string, staid bigint, souid bigint, date int, value int, quality int")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
