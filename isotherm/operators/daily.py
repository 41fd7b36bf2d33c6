"""Climate statistics built on daily values of station series.

Most functions take the output of ``aggregates.day_values``: one row per
station, element and day. A station-element series has at most one row per
calendar day, so the windows below (partitioned by station and element) hold
at most a few tens of thousands of rows, whatever the size of the raw table or
the number of parallel sources of a station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.dates import days_in_decade
from isotherm.functions.temperature import FIXED_PER_DEGREE, fixed_mean
from isotherm.operators.aggregates import exact_avg, exact_stddev, exact_sum
from isotherm.operators.joins import join_measured
from isotherm.schema import TG, TN, TX


def monthly_means(days: DataFrame) -> DataFrame:
    """Mean of day values per station, element, year and month, with the number of days."""
    return days.groupBy(
        "staid", "element", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")
    ).agg(
        fixed_mean(F.sum("day_fixed"), F.count(F.lit(1))).alias("temp_c"),
        F.count(F.lit(1)).cast("int").alias("days"),
    )


def climate_normals(
    monthly: DataFrame,
    first_year: int = 1991,
    last_year: int = 2020,
    min_days: int = 20,
    min_years: int = 10,
) -> DataFrame:
    """Monthly normals per station and element over a reference period.

    Months need ``min_days`` days; a normal needs ``min_years`` such months.
    Each year weighs one.
    """
    kept = monthly.where(F.col("year").between(first_year, last_year) & (F.col("days") >= min_days))
    return (
        kept.groupBy("staid", "element", "month")
        .agg(
            exact_avg("temp_c").alias("normal_c"),
            F.count(F.lit(1)).cast("int").alias("years"),
            exact_stddev("temp_c").alias("stddev_c"),
        )
        .where(F.col("years") >= min_years)
    )


def daily_anomalies(days: DataFrame, normals: DataFrame) -> DataFrame:
    """Each day value's departure from the normal of its station, element and month.

    The normals hold at most one row per station, element and month; they are
    measured and broadcast when small.
    """
    keyed = days.withColumn("month", F.month("obs_date"))
    joined = join_measured(keyed, normals.select("staid", "element", "month", "normal_c"), ["staid", "element", "month"])
    return joined.select(
        "staid",
        "element",
        "obs_date",
        "temp_c",
        "normal_c",
        (F.col("temp_c") - F.col("normal_c")).alias("anomaly_c"),
    )


def climate_indices_yearly(days: DataFrame) -> DataFrame:
    """Yearly frost days, icing days, summer days and tropical nights per station.

    Thresholds are strict: ``TN < 0``, ``TX < 0``, ``TX > 25``, ``TN > 20``. An
    index is NULL when its element has no day value in the year.
    """
    e, t = F.col("element"), F.col("temp_c")
    tn, tx = e == TN, e == TX
    counts = (
        days.where(e.isin(TN, TX))
        .groupBy("staid", F.year("obs_date").alias("year"))
        .agg(
            F.count(F.when(tn & (t < 0), 1)).alias("_frost"),
            F.count(F.when(tx & (t < 0), 1)).alias("_icing"),
            F.count(F.when(tx & (t > 25), 1)).alias("_summer"),
            F.count(F.when(tn & (t > 20), 1)).alias("_tropical"),
            F.count(F.when(tn, 1)).alias("tn_days"),
            F.count(F.when(tx, 1)).alias("tx_days"),
        )
    )
    has_tn, has_tx = F.col("tn_days") > 0, F.col("tx_days") > 0
    return counts.select(
        "staid",
        "year",
        F.when(has_tn, F.col("_frost")).cast("int").alias("frost_days"),
        F.when(has_tx, F.col("_icing")).cast("int").alias("icing_days"),
        F.when(has_tx, F.col("_summer")).cast("int").alias("summer_days"),
        F.when(has_tn, F.col("_tropical")).cast("int").alias("tropical_nights"),
        F.col("tn_days").cast("int").alias("tn_days"),
        F.col("tx_days").cast("int").alias("tx_days"),
    )


def degree_days(days: DataFrame, growing_base: float = 5.0, heating_base: float = 18.0) -> DataFrame:
    """Yearly growing and heating degree days per station from daily mean temperature."""
    t = F.col("temp_c")
    return (
        days.where(F.col("element") == TG)
        .groupBy("staid", F.year("obs_date").alias("year"))
        .agg(
            exact_sum(F.greatest(t - growing_base, F.lit(0.0))).alias("gdd"),
            exact_sum(F.greatest(F.lit(heating_base) - t, F.lit(0.0))).alias("hdd"),
            F.count(F.lit(1)).cast("int").alias("days"),
        )
    )


def day_pivot(days: DataFrame) -> DataFrame:
    """One row per station and day with the TN, TG and TX day values side by side.

    Adds ``tn, tg, tx`` in degrees and ``tn_fixed, tg_fixed, tx_fixed`` as exact
    fixed-point integers for comparisons and means.
    """
    e = F.col("element")

    def pick(code: str, col: str):
        return F.max(F.when(e == code, F.col(col)))

    return days.groupBy("staid", "obs_date").agg(
        pick(TN, "temp_c").alias("tn"),
        pick(TG, "temp_c").alias("tg"),
        pick(TX, "temp_c").alias("tx"),
        pick(TN, "day_fixed").alias("tn_fixed"),
        pick(TG, "day_fixed").alias("tg_fixed"),
        pick(TX, "day_fixed").alias("tx_fixed"),
    )


def diurnal_temperature_range(days: DataFrame) -> DataFrame:
    """Mean daily range (TX minus TN) per station and month, over days having both."""
    both = day_pivot(days.where(F.col("element").isin(TN, TX))).where(
        F.col("tn_fixed").isNotNull() & F.col("tx_fixed").isNotNull()
    )
    return both.groupBy(
        "staid", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")
    ).agg(
        fixed_mean(F.sum(F.col("tx_fixed") - F.col("tn_fixed")), F.count(F.lit(1))).alias("dtr_c"),
        F.count(F.lit(1)).cast("int").alias("days"),
    )


def element_consistency_check(days: DataFrame) -> DataFrame:
    """Station-days whose minimum, mean and maximum contradict each other, one row per broken rule."""
    p = day_pivot(days)
    rules = [
        ("tn_above_tx", F.col("tn_fixed") > F.col("tx_fixed")),
        ("tg_below_tn", F.col("tg_fixed") < F.col("tn_fixed")),
        ("tg_above_tx", F.col("tg_fixed") > F.col("tx_fixed")),
    ]
    issues = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()
    )
    return p.select("staid", "obs_date", F.explode(issues).alias("issue"), "tn", "tg", "tx")


def heat_wave_spells(days: DataFrame, threshold_c: float = 30.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with a TX day value of ``threshold_c`` or more.

    Consecutive hot days share ``day number - position among hot days``, so one
    window numbering and one aggregation find every run.
    """
    hot = days.where((F.col("element") == TX) & (F.col("temp_c") >= threshold_c))
    w = Window.partitionBy("staid").orderBy("obs_date")
    runs = hot.withColumn("_run", F.unix_date("obs_date") - F.row_number().over(w))
    return (
        runs.groupBy("staid", "_run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.max("temp_c").alias("peak_c"),
            fixed_mean(F.sum("day_fixed"), F.count(F.lit(1))).alias("mean_c"),
        )
        .where(F.col("days") >= min_days)
        .drop("_run")
    )


def record_dates(valid: DataFrame) -> DataFrame:
    """Record low and high of every station and element, their earliest day and how many days reached them.

    ``valid`` holds valid readings with ``value`` in tenths and ``obs_date``.
    Readings are first reduced to one extreme pair per day.
    """
    per_day = valid.groupBy("staid", "element", "obs_date").agg(
        F.min("value").alias("_lo"), F.max("value").alias("_hi")
    )
    w = Window.partitionBy("staid", "element")
    marked = per_day.withColumns({"_low": F.min("_lo").over(w), "_high": F.max("_hi").over(w)})
    at_low, at_high = F.col("_lo") == F.col("_low"), F.col("_hi") == F.col("_high")
    return marked.groupBy("staid", "element").agg(
        (F.first("_low") / 10.0).alias("low_c"),
        F.min(F.when(at_low, F.col("obs_date"))).alias("low_date"),
        F.count(F.when(at_low, 1)).cast("int").alias("low_count"),
        (F.first("_high") / 10.0).alias("high_c"),
        F.min(F.when(at_high, F.col("obs_date"))).alias("high_date"),
        F.count(F.when(at_high, 1)).cast("int").alias("high_count"),
    )


def hottest_days_top_k(days: DataFrame, k: int = 10) -> DataFrame:
    """Each station's ``k`` hottest days by TX day value, competition-ranked, ties all kept."""
    w = Window.partitionBy("staid").orderBy(F.col("temp_c").desc())
    return (
        days.where(F.col("element") == TX)
        .withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= k)
        .select("staid", "obs_date", F.col("temp_c").alias("tx_c"), F.col("rank").cast("int"))
    )


def rolling_mean(days: DataFrame, span_days: int = 30) -> DataFrame:
    """Trailing mean over the ``span_days`` calendar days ending on each day with a value."""
    w = (
        Window.partitionBy("staid", "element")
        .orderBy(F.unix_date("obs_date"))
        .rangeBetween(-(span_days - 1), 0)
    )
    return days.select(
        "staid",
        "element",
        "obs_date",
        fixed_mean(F.sum("day_fixed").over(w), F.count(F.lit(1)).over(w)).alias("mean_30d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_30d"),
    )


def day_to_day_jumps(days: DataFrame, min_jump_c: float = 10.0) -> DataFrame:
    """Days whose TG day value differs by at least ``min_jump_c`` from the previous calendar day's."""
    w = Window.partitionBy("staid").orderBy("obs_date")
    tg = days.where(F.col("element") == TG).select(
        "staid",
        "obs_date",
        F.col("temp_c").alias("tg_c"),
        F.lag("temp_c").over(w).alias("prev_c"),
        # Whole numbers, so that a step of exactly the limit counts whatever the two values are.
        (F.col("day_fixed") - F.lag("day_fixed").over(w)).alias("_step"),
        F.lag("obs_date").over(w).alias("_prev_date"),
    )
    jumps = tg.where(F.date_add("_prev_date", 1) == F.col("obs_date")).withColumn(
        "jump_c", F.col("tg_c") - F.col("prev_c")
    )
    return jumps.where(F.abs("_step") >= round(min_jump_c * FIXED_PER_DEGREE)).select("staid", "obs_date", "prev_c", "tg_c", "jump_c")


def decadal_means(days: DataFrame) -> DataFrame:
    """Mean day value per station, element and decade, with the share of the decade's days covered."""
    decade = (F.floor(F.year("obs_date") / 10) * 10).cast("int")
    return (
        days.groupBy("staid", "element", decade.alias("decade"))
        .agg(
            fixed_mean(F.sum("day_fixed"), F.count(F.lit(1))).alias("temp_c"),
            F.count(F.lit(1)).cast("int").alias("days"),
        )
        .withColumn("coverage", F.col("days") / days_in_decade(F.col("decade")))
    )


def annual_means(days: DataFrame, min_days: int = 300) -> DataFrame:
    """Mean day value per station, element and year, for years with at least ``min_days`` day values."""
    return (
        days.groupBy("staid", "element", F.year("obs_date").alias("year"))
        .agg(
            fixed_mean(F.sum("day_fixed"), F.count(F.lit(1))).alias("annual_mean"),
            F.count(F.lit(1)).alias("_days"),
        )
        .where(F.col("_days") >= min_days)
        .drop("_days")
    )


def station_yearly_pivot(annual: DataFrame) -> DataFrame:
    """Annual means of TN, TG and TX side by side, one row per station and year."""
    return (
        annual.groupBy("staid", "year")
        .pivot("element", [TN, TG, TX])
        .agg(F.first("annual_mean"))
        .select("staid", "year", F.col(TN).alias("tn"), F.col(TG).alias("tg"), F.col(TX).alias("tx"))
    )
