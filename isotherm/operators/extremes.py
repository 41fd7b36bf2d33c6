"""Record extremes of stations and the ranking by their spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.geo import strip_space
from isotherm.functions.temperature import null_sentinel, scale_tenths
from isotherm.operators.aggregates import exact_avg
from isotherm.operators.joins import inline_map, join_measured
from isotherm.operators.ranking import global_row_number
from isotherm.schema import Q_VALID, TN, TX
from isotherm.session import cut_lineage


def _valid(cleaned: DataFrame) -> DataFrame:
    return cleaned.where((F.col("quality") == Q_VALID) & F.col("temp_c").isNotNull())


def station_min(cleaned: DataFrame) -> DataFrame:
    """Lowest valid daily minimum of every station over all time."""
    return (
        _valid(cleaned).where(F.col("element") == TN).groupBy("staid").agg(F.min("temp_c").alias("min_temp"))
    )


def station_max(cleaned: DataFrame) -> DataFrame:
    """Highest valid daily maximum of every station over all time."""
    return (
        _valid(cleaned).where(F.col("element") == TX).groupBy("staid").agg(F.max("temp_c").alias("max_temp"))
    )


def join_extremes(lows: DataFrame, highs: DataFrame) -> DataFrame:
    """Stations with both a record low and a record high."""
    return lows.join(highs, "staid", "inner")


def station_spread(cleaned: DataFrame) -> DataFrame:
    """Record valid ``TN`` low, ``TX`` high and their difference, per station.

    One aggregation computes both extremes, which is the same as joining
    ``station_min`` to ``station_max`` but scans and shuffles once. Only
    stations with both extremes are kept.
    """
    t = F.col("temp_c")
    e = F.col("element")
    return (
        _valid(cleaned)
        .where(e.isin(TN, TX))
        .groupBy("staid")
        .agg(
            F.min(F.when(e == TN, t)).alias("min_temp"),
            F.max(F.when(e == TX, t)).alias("max_temp"),
        )
        .where(F.col("min_temp").isNotNull() & F.col("max_temp").isNotNull())
        .withColumn("temp_change", F.col("max_temp") - F.col("min_temp"))
    )


def station_spread_from_raw(raw: DataFrame) -> DataFrame:
    """``station_spread(clean_observations(raw))`` computed with a single scan of ``raw``.

    Per station and element one aggregation keeps the lowest and highest valid
    value, whether a gap flagged valid exists (it counts with the element fill),
    and the sums that give the element fill. The per-station table is stored
    once and the fills are derived from it, so the raw table is read once.
    """
    v = null_sentinel("value")
    valid_flag = F.col("quality") == Q_VALID
    per = cut_lineage(
        raw.where(F.col("element").isin(TN, TX)).groupBy("staid", "element").agg(
            F.min(F.when(valid_flag, v)).alias("_lo"),
            F.max(F.when(valid_flag, v)).alias("_hi"),
            F.count(F.when(valid_flag & v.isNull(), 1)).alias("_gaps"),
            F.sum(v).alias("_sum"),
            F.count(v).alias("_present"),
        )
    )
    fills = per.groupBy("element").agg(
        F.when(F.sum("_present") > 0, F.sum("_sum").cast("double") / F.sum("_present")).alias("_fill")
    )
    lookup = inline_map(fills, "element", "_fill")
    with_fill = (
        per.withColumn("_fill", lookup[F.col("element")])
        if lookup is not None
        else join_measured(per, fills, "element", "left")
    )
    gap_c = F.when(F.col("_gaps") > 0, F.col("_fill") / 10.0)
    e = F.col("element")
    return (
        with_fill.groupBy("staid")
        .agg(
            F.min(F.when(e == TN, F.least(scale_tenths("_lo"), gap_c))).alias("min_temp"),
            F.max(F.when(e == TX, F.greatest(scale_tenths("_hi"), gap_c))).alias("max_temp"),
        )
        .where(F.col("min_temp").isNotNull() & F.col("max_temp").isNotNull())
        .withColumn("temp_change", F.col("max_temp") - F.col("min_temp"))
    )


def _spread_order() -> list:
    return [F.round("temp_change", 6).desc(), F.col("staid").asc()]


def rank_spread(spread: DataFrame) -> DataFrame:
    """Stations of a spread table ranked widest first, ties by station id.

    The number of stations grows with the data, so positions are assigned by a
    distributed sort rather than by a window that gathers every station into
    one task.
    """
    ranked = global_row_number(spread, _spread_order())
    return ranked.select("rank", "staid", "min_temp", "max_temp", "temp_change")


def station_spread_ranking(cleaned: DataFrame) -> DataFrame:
    """All stations of a cleaned table ranked by spread, widest first, ties by station id."""
    return rank_spread(station_spread(cleaned))


def top_k_stations(cleaned: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` stations with the widest spread, ranked from 1.

    Sort and limit stay adjacent, so Spark keeps only the best ``k`` rows per
    task instead of sorting every station.
    """
    top = station_spread(cleaned).orderBy(*_spread_order()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*_spread_order())).alias("rank"),
        "staid",
        "min_temp",
        "max_temp",
        "temp_change",
    )


def top_station_detail(cleaned: DataFrame, top: DataFrame) -> DataFrame:
    """Valid daily ``TN`` and ``TX`` rows of the stations in ``top``, repeats included.

    ``top`` is a top-k result, so its size is bounded by ``k`` and it is broadcast.
    """
    winners = F.broadcast(top.select("staid").distinct())
    return (
        cleaned.where(F.col("element").isin(TN, TX) & (F.col("quality") == Q_VALID))
        .join(winners, "staid", "left_semi")
        .select("element", "staid", "souid", "obs_date", "temp_c", "quality")
    )


def country_spread_ranking(ranking: DataFrame, stations: DataFrame) -> DataFrame:
    """Countries ranked by the widest station spread found in them."""
    countries = stations.select("staid", F.upper(strip_space(F.col("cn"))).alias("country"))
    joined = join_measured(ranking, countries, "staid", "inner")
    per_country = joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("stations"),
        F.max("temp_change").alias("max_change"),
        F.max_by("staid", F.struct("temp_change", (-F.col("staid")).alias("neg"))).alias("top_staid"),
        exact_avg("temp_change").alias("mean_change"),
    )
    order = Window.orderBy(F.round("max_change", 6).desc(), F.col("country").asc())
    return per_country.select(
        F.row_number().over(order).alias("rank"),
        "country",
        "stations",
        "max_change",
        "top_staid",
        "mean_change",
    )
