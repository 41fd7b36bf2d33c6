"""A small hand-made fixture with results worked out by hand.

All rows are made up for this test. Station 4 is missing from the station
list on purpose, station 3 has no valid TX, and gaps include one flagged valid.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from isotherm.operators import cleaning, extremes, yearly
from isotherm.schema import DAILY_TEMP, WEATHER_STATIONS
from isotherm.sinks import writers

LOADED = dt.datetime(2024, 1, 1)
OBSERVATIONS = [
    ("TN", 1, 10, 20000101, -100, 0),
    ("TN", 1, 10, 20010101, -50, 0),
    ("TN", 2, 20, 20000101, -200, 0),
    ("TN", 2, 20, 20000102, -400, 1),
    ("TN", 3, 30, 20000101, -250, 0),
    ("TN", 3, 30, 20000102, -9999, 9),
    ("TN", 4, 40, 20000101, 100, 0),
    ("TX", 1, 10, 20000701, 300, 0),
    ("TX", 2, 20, 20000701, 200, 0),
    ("TX", 3, 30, 20000701, 450, 1),
    ("TX", 4, 40, 20000701, 250, 0),
    ("TG", 1, 10, 20000101, 0, 0),
    ("TG", 1, 10, 20000701, 200, 0),
    ("TG", 1, 10, 20010101, -9999, 9),
    ("TG", 1, 10, 20010701, 180, 1),
    ("TG", 1, 11, 20011231, 40, 0),
    ("TG", 2, 20, 20000229, 80, 0),
    ("TG", 4, 40, 20000101, -9999, 0),
]
STATIONS = [
    (1, "ALPHA", "AA", "+52:30:00", "+004:15:00", 2),
    (2, "BRAVO", "BB", "N38:45:00", "-009:07:30", 77),
    (3, "CHARLIE", "CC", "S10:00:36", "W020:30:00", 5),
]


@pytest.fixture()
def raw(spark):
    rows = [(s, so, e, d, v, q, LOADED) for e, s, so, d, v, q in OBSERVATIONS]
    return spark.createDataFrame(rows, DAILY_TEMP)


@pytest.fixture()
def stations(spark):
    return spark.createDataFrame([(*r, None, None, "") for r in STATIONS], WEATHER_STATIONS)


def test_element_means(raw):
    got = {r.element: r.mean_tenths for r in cleaning.element_global_means(raw).collect()}
    assert got == {"TN": -150.0, "TG": 100.0, "TX": 300.0}


def test_cleaning(raw):
    cleaned = cleaning.clean_observations(raw)
    assert cleaned.count() == 18
    gaps = {(r.element, r.staid, r.quality): r.temp_c for r in cleaned.where("value_tenths IS NULL").collect()}
    assert gaps == {("TN", 3, 9): -15.0, ("TG", 1, 9): 10.0, ("TG", 4, 0): 10.0}


def test_yearly_tg(raw):
    got = {
        (r.staid, r.souid, r.year): r.temp_c
        for r in yearly.yearly_means_from_raw(raw).where("element = 'TG'").collect()
    }
    assert got == {(1, 10, 2000): 10.0, (1, 10, 2001): 14.0, (1, 11, 2001): 4.0, (2, 20, 2000): 8.0, (4, 40, 2000): 10.0}


def test_ranking_in_order(raw):
    got = [tuple(r) for r in extremes.top_k_stations(cleaning.clean_observations(raw), 5).collect()]
    assert got == [(1, 1, -10.0, 30.0, 40.0), (2, 2, -20.0, 20.0, 40.0), (3, 4, 10.0, 25.0, 15.0)]
    ranked = [tuple(r) for r in extremes.rank_spread(extremes.station_spread_from_raw(raw)).orderBy("rank").collect()]
    assert ranked == got


def test_detail_files_for_top_two(raw, scratch_dir):
    cleaned = cleaning.clean_observations(raw)
    detail = extremes.top_station_detail(cleaned, extremes.top_k_stations(cleaned, 2))
    assert detail.count() == 5
    writers.export_detail(detail, os.path.join(scratch_dir, "detail"))
    assert len(glob.glob(os.path.join(scratch_dir, "detail", "staid=*", "element=*", "*.csv"))) == 4


def test_bar_and_trend_line(raw):
    means = yearly.yearly_means_from_raw(raw)
    bar = {r.staid: r.temp_range for r in yearly.change_bar_data(means).collect()}
    assert bar == {1: 10.0, 2: 0.0, 4: 0.0}
    trend = {(r.staid, r.year): r.temp_c for r in yearly.trend_line_data(means).where("element = 'TG'").collect()}
    assert trend == {(1, 2000): 10.0, (2, 2000): 8.0, (4, 2000): 10.0}


def test_element_without_values_keeps_gaps_null(spark):
    # Made-up rows: every TX value is missing, TN has values.
    rows = [
        (1, 10, "TX", 20000101, -9999, 9, LOADED),
        (1, 10, "TX", 20000102, None, 0, LOADED),
        (1, 10, "TN", 20000101, 50, 0, LOADED),
        (1, 10, "TN", 20000102, -9999, 0, LOADED),
    ]
    raw = spark.createDataFrame(rows, DAILY_TEMP)
    means = {r.element: (r.mean_tenths, r.n_values, r.n_missing) for r in cleaning.element_global_means(raw).collect()}
    assert means == {"TX": (None, 0, 2), "TN": (50.0, 1, 1)}
    cleaned = {(r.element, r.obs_date.day): r.temp_c for r in cleaning.clean_observations(raw).collect()}
    assert cleaned == {("TX", 1): None, ("TX", 2): None, ("TN", 1): 5.0, ("TN", 2): 5.0}
    means_by_year = {r.element: r.temp_c for r in yearly.yearly_means_from_raw(raw).collect()}
    assert means_by_year == {"TX": None, "TN": 5.0}
    assert extremes.station_spread_from_raw(raw).count() == 0
