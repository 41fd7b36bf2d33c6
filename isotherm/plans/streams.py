"""Jobs that run the streaming pipelines over ``daily_temp`` until caught up, then read their tables.

Each job gives its stream a fresh checkpoint and output folder under the
session's checkpoint folder, processes every file available, and returns the
resulting table as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.session import scratch_path
from isotherm.streaming import observations as st


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def streaming_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted observations cleaned by the streaming ingest (rejected rows go to quarantine)."""
    table, checkpoint = _folders(spark, "stream_clean")
    quarantine = table.replace("/table", "/quarantine")
    st.run_until_caught_up(st.start_clean_ingest(st.observation_stream(spark, data_dir), table, quarantine, checkpoint))
    cleaned = st.read_batches(spark, table, st.CLEANED_STREAM_SCHEMA)
    return cleaned.select("staid", "souid", "element", "obs_date", "temp_c", "quality", "loaded_at")


def streaming_yearly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means per station and element kept current by a stateful stream."""
    table, checkpoint = _folders(spark, "stream_yearly")
    st.run_until_caught_up(st.start_yearly_means(st.observation_stream(spark, data_dir), table, checkpoint))
    return st.current_yearly_means(st.read_update_log(spark, table))


def delivery_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, stations and late rows per hour of delivery."""
    table, checkpoint = _folders(spark, "stream_delivery")
    st.run_until_caught_up(st.start_delivery_partials(st.observation_stream(spark, data_dir), table, checkpoint))
    partials = spark.read.schema(
        "window_start timestamp, window_end timestamp, staid bigint, rows bigint, late_rows bigint, batch_id long"
    ).parquet(table)
    return st.delivery_window_counts(partials)


def streaming_record_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that broke a station's record high TX or record low TN, in date order."""
    table, checkpoint = _folders(spark, "stream_records")
    st.run_until_caught_up(st.start_day_extremes(st.observation_stream(spark, data_dir), table, checkpoint))
    partials = spark.read.schema(
        "staid bigint, element string, obs_date date, hi int, lo int, batch_id long"
    ).parquet(table)
    return st.record_alerts(partials)
