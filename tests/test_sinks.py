"""Writers and readers: layouts on disk and exact round trips."""

from __future__ import annotations

import csv
import glob
import os

from pyspark.sql import functions as F

from isotherm.operators import extremes, yearly
from isotherm.plans import observations
from isotherm.schema import CLEANED, YEARLY_STORED
from isotherm.sinks import writers
from isotherm.sources.tables import read_daily_temp


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_station_csv_round_trip(spark, odd_dir, scratch_dir):
    out = os.path.join(scratch_dir, "export")
    back = observations.export_station_csv(spark, odd_dir, out)
    raw = read_daily_temp(spark, odd_dir).select("element", "staid", "souid", "date", "value", "quality")
    assert _bag(back) == _bag(raw)
    folders = glob.glob(os.path.join(out, "element=*", "staid=*"))
    pairs = {tuple(r) for r in raw.select("element", "staid").distinct().collect()}
    assert len(folders) == len(pairs)
    for part in glob.glob(os.path.join(out, "element=*", "staid=*", "*.csv")):
        with open(part, newline="") as fh:
            assert next(csv.reader(fh)) == ["souid", "date", "value", "quality"]


def test_cleaned_overwrite_keeps_other_elements(spark, tiny_dir, scratch_dir):
    path = os.path.join(scratch_dir, "cleaned")
    cleaned = observations.cleaned_observations(spark, tiny_dir)
    writers.write_cleaned(cleaned, path)
    before = writers.read_cleaned(spark, path).groupBy("element").count().collect()
    writers.write_cleaned(cleaned.where("element = 'TN'").limit(3), path)
    after = {r.element: r["count"] for r in writers.read_cleaned(spark, path).groupBy("element").count().collect()}
    assert after["TN"] == 3
    assert {r.element: r["count"] for r in before if r.element != "TN"} == {k: v for k, v in after.items() if k != "TN"}


def test_yearly_store_has_station_folders_and_round_trips(spark, tiny_dir, scratch_dir):
    path = os.path.join(scratch_dir, "yearly")
    means = yearly.yearly_means(observations.cleaned_observations(spark, tiny_dir))
    writers.write_yearly(means, path)
    assert _bag(writers.read_yearly(spark, path)) == _bag(means)
    one = glob.glob(os.path.join(path, "element=TG", "staid=*"))[0]
    assert not any("staid" in f.name for f in spark.read.parquet(one).schema.fields)


def test_empty_yearly_folder_reads_no_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "empty")
    os.makedirs(path)
    assert writers.read_yearly(spark, path).count() == 0
    assert yearly.trend_line_data(writers.read_yearly(spark, path)).count() == 0


def test_top5_report_files(spark, tiny_dir, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    top = observations.top5_report(spark, tiny_dir, out)
    files = glob.glob(os.path.join(out, "summary", "*.csv"))
    assert len(files) == 1
    with open(files[0], newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["Station ID", "Minimum Temperature", "Maximum Temperature", "Temperature Change"]
    assert len(rows) == 1 + top.count()
    detail = glob.glob(os.path.join(out, "detail", "staid=*", "element=*"))
    assert {os.path.basename(os.path.dirname(d)) for d in detail} == {f"staid={r.staid}" for r in top.collect()}


def test_no_summary_without_qualifying_station(spark, scratch_dir):
    empty = spark.createDataFrame([], CLEANED)
    top = extremes.top_k_stations(empty)
    assert not writers.export_summary(top, os.path.join(scratch_dir, "summary"))
    assert not os.path.exists(os.path.join(scratch_dir, "summary"))


def test_yearly_schema_is_declared():
    assert YEARLY_STORED.fieldNames()[-2:] == ["element", "staid"]


def test_cleaning_keeps_rows_and_quality(spark, odd_dir):
    raw = read_daily_temp(spark, odd_dir)
    cleaned = observations.cleaned_observations(spark, odd_dir)
    assert cleaned.count() == raw.count()
    assert _bag(cleaned.groupBy("quality").count()) == _bag(raw.groupBy("quality").count())
    assert cleaned.where(F.col("value_tenths") == -9999).count() == 0
