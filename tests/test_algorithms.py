"""Per-series algorithms and sketches checked against brute-force numpy and pandas versions."""

from __future__ import annotations

import math
from datetime import date

import duckdb
import numpy as np
import pandas as pd
import pytest

from isotherm.operators.daily import day_to_day_jumps
from isotherm.operators.joins import measured
from isotherm.plans import climate


def valid_frame(data_dir: str) -> pd.DataFrame:
    df = duckdb.sql(
        f"""SELECT staid, souid, element, date, value FROM '{data_dir}/daily_temp.parquet'
            WHERE quality = 0 AND value IS NOT NULL AND value <> -9999 AND date IS NOT NULL"""
    ).df()
    df["obs_date"] = pd.to_datetime(df["date"].astype(str), format="%Y%m%d", errors="coerce")
    return df[df["obs_date"].notna()].copy()


def annual_frame(data_dir: str) -> pd.DataFrame:
    v = valid_frame(data_dir)
    days = v.groupby(["staid", "element", "obs_date"])["value"].mean().reset_index()
    days["year"] = days["obs_date"].dt.year
    grouped = days.groupby(["staid", "element", "year"])["value"]
    annual = pd.DataFrame({"mean": grouped.mean() / 10.0, "n": grouped.size()}).reset_index()
    return annual[annual["n"] >= 300]


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_percentiles_within_rank_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    v = valid_frame(data_dir)
    got = climate.approx_station_percentiles(spark, data_dir).toPandas()
    assert len(got) == v.groupby(["staid", "element"]).ngroups
    for row in got.itertuples():
        temps = np.sort(v[(v.staid == row.staid) & (v.element == row.element)]["value"].to_numpy() / 10.0)
        n = len(temps)
        assert row.n == n
        for q, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = np.nonzero(np.isclose(temps, value))[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.01 * n + 1


def test_distinct_station_days_within_five_percent(spark, odd_dir):
    exact = duckdb.sql(
        f"""SELECT element, CAST(date / 10000 AS INT) AS year, COUNT(DISTINCT (staid, date)) AS d, COUNT(*) AS n
            FROM '{odd_dir}/daily_temp.parquet'
            WHERE date IS NOT NULL AND try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NOT NULL
            GROUP BY ALL"""
    ).df()
    got = climate.approx_distinct_station_days(spark, odd_dir).toPandas()
    merged = exact.merge(got, on=["element", "year"])
    assert len(merged) == len(exact) == len(got)
    assert (merged["rows"] == merged["n"]).all()
    assert (abs(merged["station_days"] - merged["d"]) <= 0.05 * merged["d"]).all()


def test_heavy_stations(spark, odd_dir):
    counts = duckdb.sql(f"SELECT staid, COUNT(*) AS n FROM '{odd_dir}/daily_temp.parquet' GROUP BY staid").df()
    share = dict(zip(counts.staid, counts.n / counts.n.sum()))
    got = {r.staid: r.share for r in climate.approx_heavy_stations(spark, odd_dir).collect()}
    assert {s for s, v in share.items() if v >= 0.01} <= set(got)
    assert all(share[s] >= 0.005 and abs(share[s] - v) <= 0.002 for s, v in got.items())


def test_iterative_outlier_removal_matches_loop(spark, odd_dir):
    v = valid_frame(odd_dir)
    v["month"] = v["obs_date"].dt.month
    v["t"] = v["value"] / 10.0
    want = []
    for _, g in v.groupby(["staid", "element", "month"]):
        g = g.copy()
        round_no = 0
        while len(g) >= 30:
            sd = g["t"].std(ddof=1)
            if not sd > 0:
                break
            round_no += 1
            far = (g["t"] - g["t"].mean()).abs() > 4 * sd
            if not far.any():
                break
            for r in g[far].itertuples():
                want.append((r.staid, r.souid, r.element, r.obs_date.date(), r.t, round_no))
            g = g[~far]
    got = [tuple(r) for r in climate.iterative_outlier_removal(spark, odd_dir).collect()]
    assert sorted(got) == sorted(want)


def test_sen_slope_matches_numpy(spark, odd_dir):
    annual = annual_frame(odd_dir)
    got = {(r.staid, r.element): r for r in climate.sen_slope_trend(spark, odd_dir).collect()}
    expected = 0
    for (staid, element), g in annual.groupby(["staid", "element"]):
        if len(g) < 10:
            continue
        expected += 1
        g = g.sort_values("year")
        y, m = g["year"].to_numpy(float), g["mean"].to_numpy()
        i, j = np.triu_indices(len(y), 1)
        row = got[(staid, element)]
        assert row.sen_slope_per_decade == pytest.approx(10 * np.median((m[j] - m[i]) / (y[j] - y[i])), abs=1e-9)
        assert row.mk_s == int(np.sign(m[j] - m[i]).sum())
        assert row.n_years == len(y)
    assert len(got) == expected


def test_break_detection_matches_numpy(spark, odd_dir):
    annual = annual_frame(odd_dir)
    got = {r.staid: r for r in climate.break_detection_snht(spark, odd_dir).collect()}
    expected = set()
    for staid, g in annual[annual.element == "TG"].groupby("staid"):
        g = g.sort_values("year")
        x = g["mean"].to_numpy()
        n = len(x)
        if n < 20 or x.std(ddof=1) == 0:
            continue
        expected.add(staid)
        z = (x - x.mean()) / x.std(ddof=1)
        t = [k * z[:k].mean() ** 2 + (n - k) * z[k:].mean() ** 2 for k in range(1, n)]
        k = int(np.argmax(t)) + 1
        row = got[staid]
        assert row.break_year == g["year"].iloc[k]
        assert row.t_max == pytest.approx(t[k - 1], rel=1e-9)
        assert row.shift_c == pytest.approx(x[k:].mean() - x[:k].mean(), abs=1e-9)
    assert set(got) == expected


def test_seasonal_fit_matches_lstsq(spark, tiny_dir):
    v = valid_frame(tiny_dir)
    days = v.groupby(["staid", "element", "obs_date"])["value"].mean().reset_index()
    got = {(r.staid, r.element): r for r in climate.seasonal_cycle_fit(spark, tiny_dir).collect()}
    w = 2 * math.pi / 365.25
    checked = 0
    for (staid, element), g in days.groupby(["staid", "element"]):
        if len(g) < 365:
            continue
        t = (g["obs_date"].dt.dayofyear - 1).to_numpy(float)
        y = g["value"].to_numpy() / 10.0
        a = np.column_stack([np.ones_like(t), np.cos(w * t), np.sin(w * t)])
        beta, *_ = np.linalg.lstsq(a, y, rcond=None)
        row = got[(staid, element)]
        assert row.level_c == pytest.approx(beta[0], abs=1e-6)
        assert row.amplitude_c == pytest.approx(math.hypot(beta[1], beta[2]), abs=1e-6)
        resid = y - a @ beta
        assert row.r2 == pytest.approx(1 - (resid**2).sum() / ((y - y.mean()) ** 2).sum(), abs=1e-6)
        checked += 1
    assert checked == len(got)


def test_long_arrays_are_not_broadcast_however_few_rows(spark):
    few = spark.createDataFrame([(1, ["x" * 100] * 50)], "id long, names array<string>")
    plan = lambda df: df._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" in plan(measured(few))
    assert "ResolvedHint" not in plan(measured(few, max_bytes=4_000))


def test_a_jump_of_exactly_the_limit_counts(spark):
    days = spark.createDataFrame(
        [(1, "TG", date(2020, 1, 1), -41.8, -418_000_000), (1, "TG", date(2020, 1, 2), -31.8, -318_000_000)],
        "staid long, element string, obs_date date, temp_c double, day_fixed long",
    )
    assert day_to_day_jumps(days).count() == 1
