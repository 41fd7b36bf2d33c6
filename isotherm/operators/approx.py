"""Sketch-based summaries: percentiles, distinct station-days and heavy stations.

All three use aggregates that Spark merges map-side (quantile sketches,
HyperLogLog++ and plain counts), so a station holding a large share of all
rows never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.dates import parse_date_key
from isotherm.session import cut_lineage


def station_percentiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of valid temperatures per station and element.

    ``percentile_approx`` returns values that occur in the data; its rank error
    is at most ``n / accuracy``.
    """
    q = F.percentile_approx("temp_c", [0.1, 0.5, 0.9], accuracy)
    return (
        valid.groupBy("staid", "element")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("staid", "element", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
    )


def distinct_station_days(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (station, day) pairs and exact row counts per element and year."""
    obs_date = parse_date_key("date")
    dated = raw.withColumn("obs_date", obs_date).where(F.col("obs_date").isNotNull())
    station_day = F.col("staid") * 100_000_000 + F.col("date")
    return dated.groupBy("element", F.year("obs_date").alias("year")).agg(
        F.approx_count_distinct(station_day, rsd).alias("station_days"),
        F.count(F.lit(1)).alias("rows"),
    )


def heavy_stations(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Stations holding at least ``min_share`` of all rows, with their share.

    Counts are exact: one count per station, combined map-side. The per-station
    table is stored once; the total is summed from it on the executors and
    comes back as a single number.
    """
    counts = cut_lineage(raw.groupBy("staid").agg(F.count(F.lit(1)).alias("_rows")))
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    return (
        counts.withColumn("share", F.col("_rows") / F.lit(total))
        .where(F.col("share") >= min_share)
        .select("staid", "share")
    )
