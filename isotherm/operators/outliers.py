"""Outliers against each station's usual values for the calendar month.

Group statistics come from exact integer sums of tenths (count, sum, sum of
squares), combined map-side, and are joined back to the readings as a small
measured table. Nothing gathers a group's readings into one task.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.operators.joins import join_measured
from isotherm.session import cut_lineage

GROUP = ["staid", "element", "_month"]


def _group_stats(readings: DataFrame) -> DataFrame:
    """Count, mean and sample standard deviation per station, element and calendar month.

    Mean and variance are computed from exact integer sums, so the result does
    not depend on the order in which rows are combined.
    """
    v = F.col("value").cast("decimal(38,0)")
    sums = readings.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(v).alias("_s1"),
        F.sum(v * v).alias("_s2"),
    )
    n = F.col("_n").cast("decimal(38,0)")
    numerator = (n * F.col("_s2") - F.col("_s1") * F.col("_s1")).cast("double")
    return sums.select(
        *GROUP,
        "_n",
        (F.col("_s1").cast("double") / F.col("_n") / 10.0).alias("_mean"),
        F.when(F.col("_n") > 1, F.sqrt(numerator / (F.col("_n") * (F.col("_n") - 1))) / 10.0).alias("_sd"),
    )


def _with_month(valid: DataFrame) -> DataFrame:
    return valid.withColumn("_month", F.month("obs_date"))


def zscore_flags(valid: DataFrame, threshold: float = 5.0, min_readings: int = 30) -> DataFrame:
    """Valid readings whose z-score within their station-month exceeds ``threshold``.

    Groups with fewer than ``min_readings`` readings or no spread are skipped.
    """
    readings = _with_month(valid)
    stats = _group_stats(readings).where((F.col("_n") >= min_readings) & (F.col("_sd") > 0))
    joined = join_measured(readings, stats, GROUP)
    z = (F.col("temp_c") - F.col("_mean")) / F.col("_sd")
    return (
        joined.withColumn("z", z)
        .where(F.abs("z") > threshold)
        .select("staid", "souid", "element", "obs_date", "temp_c", "z")
    )


def _far(k: float) -> Column:
    return F.abs(F.col("temp_c") - F.col("_mean")) > k * F.col("_sd")


def iterative_outlier_removal(valid: DataFrame, k: float = 4.0, min_readings: int = 30) -> DataFrame:
    """Readings removed by repeated ``k``-sigma clipping within station-month groups, with their round.

    After the first round only the groups that lost readings can lose more, so
    later rounds read just those groups' remaining readings, stored in the
    checkpoint folder so that each round starts from a short lineage.
    """
    remaining = _with_month(valid).select("staid", "souid", "element", "obs_date", "temp_c", "value", "_month")
    removed_parts: list[DataFrame] = []
    for round_no in count(1):
        stats = _group_stats(remaining).where((F.col("_n") >= min_readings) & (F.col("_sd") > 0))
        flagged = join_measured(remaining, stats, GROUP).withColumn("_out", _far(k))
        removed = cut_lineage(
            flagged.where("_out").select("staid", "souid", "element", "obs_date", "temp_c", *GROUP[2:])
        )
        if removed.isEmpty():
            break
        removed_parts.append(removed.withColumn("round", F.lit(round_no)))
        touched = removed.select(*GROUP).distinct()
        remaining = cut_lineage(
            join_measured(flagged.where(~F.col("_out")), touched, GROUP, "left_semi").select(
                "staid", "souid", "element", "obs_date", "temp_c", "value", "_month"
            )
        )
    if not removed_parts:
        return valid.sparkSession.createDataFrame(
            [], "staid long, souid long, element string, obs_date date, temp_c double, round int"
        )
    result = removed_parts[0]
    for part in removed_parts[1:]:
        result = result.unionByName(part)
    return result.select("staid", "souid", "element", "obs_date", "temp_c", "round")
