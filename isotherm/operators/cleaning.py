"""Cleaning of raw observations: missing values, imputation, units and dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.dates import parse_date_key
from isotherm.functions.temperature import null_sentinel, scale_tenths
from isotherm.operators.joins import inline_map, join_measured


def cast_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Casts columns to the given types; values that do not convert become NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in columns.items()})


def element_global_means(raw: DataFrame) -> DataFrame:
    """The mean of every element's non-missing raw values, in tenths.

    Every row counts, repeats and suspect values included; the missing sentinel
    and NULL do not. The mean is the gap fill of ``clean_observations``. The
    aggregate is combined map-side, so a station holding a large share of the
    rows does not slow it down.
    """
    v = null_sentinel("value")
    return raw.groupBy("element").agg(
        F.sum(v).alias("_sum"),
        F.count(v).alias("n_values"),
        F.count(F.lit(1)).alias("_rows"),
    ).select(
        "element",
        F.when(F.col("n_values") > 0, F.col("_sum").cast("double") / F.col("n_values")).alias("mean_tenths"),
        "n_values",
        (F.col("_rows") - F.col("n_values")).alias("n_missing"),
    )


def _element_fill(raw: DataFrame, means: DataFrame) -> tuple[DataFrame, str]:
    """Attach the element fill as column ``_fill``; literals if few elements, else a join."""
    lookup = inline_map(means, "element", "mean_tenths")
    if lookup is not None:
        return raw.withColumn("_fill", lookup[F.col("element")]), "_fill"
    fills = means.select("element", F.col("mean_tenths").alias("_fill"))
    return join_measured(raw, fills, "element", "left"), "_fill"


def clean_observations(raw: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """Raw observations to cleaned ones, one output row per input row.

    The sentinel and NULL become missing; a missing value takes the mean of its
    element over all stations and days; tenths become degrees; the ``YYYYMMDD``
    key becomes a date (NULL when impossible). Quality codes are kept as they
    are, even for filled values.
    """
    means = element_global_means(raw) if means is None else means
    with_fill, fill = _element_fill(raw, means)
    v = null_sentinel("value")
    return with_fill.select(
        "element",
        "staid",
        "souid",
        parse_date_key("date").alias("obs_date"),
        F.when(v.isNotNull(), scale_tenths(v)).otherwise(F.col(fill) / 10.0).alias("temp_c"),
        "quality",
        v.alias("value_tenths"),
    )


def impute_by_station_month(raw: DataFrame) -> DataFrame:
    """Cleaning with the station's own mean for the element and calendar month as fill.

    A missing value takes the mean of the non-missing values of its station,
    element and calendar month over all years and sources; when there is none,
    or its date does not parse, the element's global mean; failing that it stays
    NULL. ``fill_level`` records which fill was used.
    """
    v = null_sentinel("value")
    obs_date = parse_date_key("date")
    dated = raw.withColumns({"_v": v, "obs_date": obs_date, "_month": F.month(obs_date)})
    station_month = (
        dated.where(F.col("_v").isNotNull() & F.col("_month").isNotNull())
        .groupBy("staid", "element", "_month")
        .agg((F.sum("_v").cast("double") / F.count("_v")).alias("_sm_fill"))
    )
    joined = join_measured(dated, station_month, ["staid", "element", "_month"], "left")
    with_fill, fill = _element_fill(joined, element_global_means(raw))
    level = (
        F.when(F.col("_v").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("_sm_fill").isNotNull(), F.lit("station_month"))
        .when(F.col(fill).isNotNull(), F.lit("element"))
        .otherwise(F.lit("none"))
    )
    chosen = F.coalesce(F.col("_sm_fill"), F.col(fill))
    return with_fill.select(
        "element",
        "staid",
        "souid",
        "obs_date",
        F.when(F.col("_v").isNotNull(), scale_tenths("_v")).otherwise(chosen / 10.0).alias("temp_c"),
        "quality",
        F.col("_v").alias("value_tenths"),
        level.alias("fill_level"),
    )


def keep_quality(df: DataFrame, codes: tuple[int, ...] = (0,)) -> DataFrame:
    """Rows whose quality code is one of ``codes``; NULL codes are dropped."""
    return df.where(F.col("quality").isin(*codes))


def keep_stations(df: DataFrame, station_ids: list[int]) -> DataFrame:
    """Rows of the given stations only."""
    return df.where(F.col("staid").isin(*station_ids))


def station_series(cleaned: DataFrame, staid: int) -> DataFrame:
    """The full cleaned series of one station, ordered by day (NULL last), element, source."""
    return (
        cleaned.where(F.col("staid") == F.lit(staid))
        .select("element", "souid", "obs_date", "temp_c", "quality", "value_tenths")
        .orderBy(F.col("obs_date").asc_nulls_last(), "element", "souid")
    )
