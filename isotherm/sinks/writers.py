"""Writers of cleaned tables, yearly means and CSV exports.

Partitioned writes ask Spark to *rebalance* by the partition columns first: each
folder then receives a few well-sized files, and adaptive execution splits a
folder whose rows would otherwise land in one task (a station holding a large
share of all rows) across several tasks and files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.schema import CLEANED, RAW_CSV, SUMMARY_LABELS, YEARLY_STORED


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    mode: str = "overwrite",
    dynamic: bool = False,
    header: bool = True,
    rebalance: bool = True,
) -> None:
    """Write ``df`` to ``path``, one folder per value of ``partition_by``.

    With ``dynamic=True`` an overwrite replaces only the partitions present in
    ``df`` and keeps the others. ``rebalance=False`` skips the shuffle when the
    partition columns have only a few values, so that every task can write its
    own rows into each folder without producing many small files.
    """
    out = df.hint("rebalance", *partition_by) if partition_by and rebalance else df
    writer = out.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if fmt == "csv":
        writer = writer.option("header", header)
    writer.save(path)


def write_cleaned(cleaned: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Store cleaned observations partitioned by element.

    Overwriting replaces only the elements present in ``cleaned``; the others
    stay as they were. With three elements each task writes at most three
    files, so the rows are written where they are, without a shuffle.
    """
    write_table(cleaned, path, ["element"], fmt=fmt, dynamic=True, rebalance=False)


def read_cleaned(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Cleaned observations stored by ``write_cleaned``, with the declared schema."""
    reader = spark.read.schema(CLEANED).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path).select(*CLEANED.fieldNames())


def write_yearly(yearly: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Store yearly means with one folder per element and station, replacing earlier output.

    The station id lives in the folder name, not in the files.
    """
    write_table(yearly, path, ["element", "staid"], fmt=fmt)


def read_yearly(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Yearly means written by ``write_yearly``; element and station come from folder names.

    An empty folder reads as an empty table.
    """
    reader = spark.read.schema(YEARLY_STORED).format(fmt).option("basePath", path)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path).select("element", "staid", "souid", "year", "temp_c", "quality")


def export_station_csv(raw: DataFrame, path: str) -> DataFrame:
    """Write raw observations as CSV with header, one folder per element and station.

    Returns the rows written. NULL values are written as empty fields and read
    back as NULL.
    """
    rows = raw.select("element", "staid", "souid", "date", "value", "quality")
    write_table(rows, path, ["element", "staid"], fmt="csv")
    return rows


def read_station_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read back the per-station CSV export of ``export_station_csv``."""
    return (
        spark.read.schema(RAW_CSV)
        .option("header", True)
        .option("basePath", path)
        .csv(path)
        .select("element", "staid", "souid", "date", "value", "quality")
    )


def write_series_files(lines: DataFrame, path: str) -> None:
    """Write each station series as a CSV text file: its header line, then its data lines, in file order.

    ``lines`` holds ``element, staid, line_no, line`` (the header included, as
    the first line of its series). Each series becomes one folder
    ``element=<E>/station=<id>``; lines are clustered by series and sorted by line
    number within each task, so every file starts with its header and keeps the
    original order. A series is one delivered file, so a task holds at most a
    few series' lines.
    """
    (
        lines.repartition("element", "staid")
        .sortWithinPartitions("element", "staid", "line_no")
        .select("element", F.col("staid").alias("station"), F.col("line").alias("value"))
        .write.mode("overwrite")
        .partitionBy("element", "station")
        .text(path)
    )


def with_labels(df: DataFrame, labels: dict[str, str] = SUMMARY_LABELS) -> DataFrame:
    """The labelled columns only, renamed to their display labels."""
    return df.select(*[F.col(c).alias(label) for c, label in labels.items()])


def export_summary(top: DataFrame, path: str) -> bool:
    """Write the labelled top-k summary as a single CSV file; no file when there is no row.

    The summary holds at most ``k`` rows, so one task writes it. Returns whether
    a file was written.
    """
    if top.isEmpty():
        return False
    with_labels(top.orderBy("rank")).coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return True


def export_detail(detail: DataFrame, path: str) -> None:
    """Write top-station detail rows as CSV, one folder per station and element.

    A station-element without rows gets no folder.
    """
    write_table(detail, path, ["staid", "element"], fmt="csv")
