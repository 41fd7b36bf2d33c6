"""Streaming jobs resumed after a stop give the same final tables as one batch run."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from isotherm.operators.aggregates import valid_readings
from isotherm.plans import streams
from isotherm.sources.tables import read_daily_temp
from isotherm.streaming import observations as st


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def _deliveries(spark, data_dir):
    """Split the stored observations into two deliveries by load time."""
    raw = read_daily_temp(spark, data_dir)
    cut = raw.selectExpr("percentile_approx(loaded_at, 0.5) AS c").first().c
    first = raw.where(F.col("loaded_at") <= F.lit(cut))
    second = raw.where(F.col("loaded_at") > F.lit(cut))
    return raw, first, second, cut


def _deliver(df, folder, name):
    staging = os.path.join(folder, "_staging_" + name)
    df.coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.rename(os.path.join(staging, part), os.path.join(folder, f"daily_temp_{name}.parquet"))


def test_yearly_means_state_survives_restart(spark, tiny_dir, scratch_dir):
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    raw, first, second, _ = _deliveries(spark, tiny_dir)
    updates, checkpoint = os.path.join(scratch_dir, "updates"), os.path.join(scratch_dir, "ckpt")
    _deliver(first, incoming, "a")
    st.run_until_caught_up(st.start_yearly_means(st.observation_stream(spark, incoming), updates, checkpoint))
    _deliver(second, incoming, "b")
    st.run_until_caught_up(st.start_yearly_means(st.observation_stream(spark, incoming), updates, checkpoint))
    got = st.current_yearly_means(st.read_update_log(spark, updates))
    want = valid_readings(raw).groupBy("staid", "element", F.year("obs_date").alias("year")).agg(
        (F.sum("value").cast("double") / F.count(F.lit(1)) / 10.0).alias("temp_c"),
        F.count(F.lit(1)).alias("readings"),
        F.max("loaded_at").alias("last_loaded"),
    )
    assert _bag(got) == _bag(want)


def test_delivery_partials_merge_across_batches(spark, tiny_dir, scratch_dir):
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    raw, first, second, _ = _deliveries(spark, tiny_dir)
    partials, checkpoint = os.path.join(scratch_dir, "partials"), os.path.join(scratch_dir, "ckpt")
    _deliver(first, incoming, "a")
    _deliver(second, incoming, "b")
    stream = st.observation_stream(spark, incoming, max_files_per_trigger=1)
    st.run_until_caught_up(st.start_delivery_partials(stream, partials, checkpoint))
    read = spark.read.parquet(partials)
    assert read.select("batch_id").distinct().count() == 2
    merged = st.delivery_window_counts(read.drop("batch_id"))
    once = st.delivery_window_counts(st.delivery_partials(raw))
    assert _bag(merged) == _bag(once)


def test_a_table_stored_as_a_folder_of_part_files_streams_whole(spark, tiny_dir, scratch_dir):
    whole = spark.read.parquet(f"{tiny_dir}/daily_temp.parquet")
    whole.repartition(4).write.parquet(f"{scratch_dir}/daily_temp.parquet")
    for job in (streams.streaming_clean_ingest, streams.streaming_yearly_means, streams.delivery_window_counts, streams.streaming_record_alerts):
        one, parts = job(spark, tiny_dir), job(spark, scratch_dir)
        assert one.count() > 0
        assert one.exceptAll(parts).isEmpty() and parts.exceptAll(one).isEmpty()
