"""Physical plans: filters reach the scan, columns are pruned, top-k stays top-k, no pair explosions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from isotherm.functions.dates import parse_date_key
from isotherm.functions.geo import dms_to_degrees
from isotherm.plans import climate, observations, yearly


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_take_ordered(spark, tiny_dir):
    text = plan(observations.top5_temperature_changes(spark, tiny_dir))
    assert "TakeOrderedAndProject" in text


def test_valid_filter_and_columns_reach_the_scan(spark, tiny_dir):
    text = plan(climate.monthly_means(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(quality), EqualTo(quality,0)" in text
    assert "ReadSchema: struct<staid:bigint,element:string,date:int,value:int,quality:int>" in text


@pytest.mark.parametrize(
    "job",
    [
        observations.country_spread_ranking,
        yearly.heatmap_data,
    ],
)
def test_no_cartesian_products(spark, tiny_dir, job):
    text = plan(job(spark, tiny_dir))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_date_keys(spark):
    rows = spark.createDataFrame(
        [(20230230,), (20240229,), (17560101,), (None,), (19990431,), (20230229,), (2023011,), (-20230101,)], "d int"
    )
    got = [r[0] for r in rows.select(parse_date_key("d")).collect()]
    assert got == [None, dt.date(2024, 2, 29), dt.date(1756, 1, 1), None, None, None, None, None]


def test_coordinates(spark):
    # Made-up coordinate texts covering the accepted and rejected forms.
    texts = ["+52:30:00", "N38:45:00", "S10:00:36", "-009:07:30", "W020:30:00", "  52:30:00 ", "+52:30", "", None, "+??:??:??", "X10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r[0], r[1]) for r in df.select(dms_to_degrees("t"), dms_to_degrees("t", signed=False)).collect()]
    assert got[0] == (52.5, 52.5)
    assert got[1] == (38.75, 38.75)
    assert got[2][0] == pytest.approx(-10.01)
    assert got[3] == (-9.125, 9.125)
    assert got[4] == (-20.5, -20.5)
    assert got[5] == (52.5, 2.5)
    assert all(v == (None, None) for v in got[6:10])
    assert got[10] == (None, 10.0)  # the older reading takes any first character as the direction


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


def test_results_do_not_depend_on_partitioning(spark, tiny_dir):
    base = _sorted(yearly.yearly_means(spark, tiny_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = _sorted(yearly.yearly_means(spark, tiny_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again


def test_every_cleaned_element_keeps_its_mean(spark, odd_dir):
    cleaned = observations.clean_observations(spark, odd_dir)
    means = {r.element: r.mean_tenths for r in observations.element_global_means(spark, odd_dir).collect()}
    got = cleaned.groupBy("element").agg(F.avg("temp_c").alias("m")).collect()
    for r in got:
        assert r.m * 10 == pytest.approx(means[r.element], rel=1e-9)


def test_single_scan_yearly_equals_cleaned_path(spark, odd_dir):
    from isotherm.operators import cleaning
    from isotherm.operators import yearly as ops
    from isotherm.sources.tables import read_daily_temp

    raw = read_daily_temp(spark, odd_dir)
    cleaned = cleaning.clean_observations(raw)
    assert _sorted(ops.yearly_means_from_raw(raw).collect()) == _sorted(ops.yearly_means(cleaned).collect())
    assert _sorted(ops.merged_sources_from_raw(raw).collect()) == _sorted(
        ops.yearly_means_merged_sources(cleaned).collect()
    )


def test_single_scan_spread_equals_cleaned_path(spark, odd_dir):
    from isotherm.operators import cleaning, extremes
    from isotherm.sources.tables import read_daily_temp

    raw = read_daily_temp(spark, odd_dir)
    assert _sorted(extremes.station_spread_from_raw(raw).collect()) == _sorted(
        extremes.station_spread(cleaning.clean_observations(raw)).collect()
    )


def test_coordinates_and_winners_are_broadcast(spark, tiny_dir):
    assert "BroadcastHashJoin" in plan(yearly.heatmap_data(spark, tiny_dir))
    detail = plan(observations.top5_station_detail(spark, tiny_dir))
    assert "BroadcastHashJoin" in detail and "LeftSemi" in detail
