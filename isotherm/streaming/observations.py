"""Structured Streaming jobs over arriving observation files.

Sinks are made exactly-once without a transactional table format: every
micro-batch writes under its own ``batch_id`` partition with dynamic partition
overwrite, so a batch replayed after a failure replaces its own output instead
of adding to it. Progress lives in the checkpoint folder, so a stopped query
resumes where it left off.

Jobs that must not drop late rows keep no watermark. The per-key yearly means
keep their running aggregates in Spark's state store (bounded by stations x
elements x years); the delivery windows and the record alerts keep no state at
all: each micro-batch appends small partial aggregates of its own rows, and a
batch job merges the partials into the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.dates import day_end_epoch, parse_date_key
from isotherm.functions.temperature import is_valid_reading, null_sentinel, scale_tenths
from isotherm.operators.quality import RAW_COLUMNS, with_rejection_reason
from isotherm.schema import DAILY_TEMP, TN, TX


def observation_stream(
    spark: SparkSession, folder: str, glob: str = "daily_temp*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw observation files arriving in ``folder`` as a stream, with the declared schema.

    Whatever matches ``glob`` is read: single files, and folders with all their part files.
    """
    reader = spark.readStream.schema(DAILY_TEMP)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{glob}")


def _batch_writer(path: str, partition_by: list[str]):
    """A foreachBatch function that writes a batch idempotently under its ``batch_id``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by, "batch_id")
            .parquet(path)
        )

    return write


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything that had arrived."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def cleaned_rows(raw: DataFrame) -> DataFrame:
    """Accepted rows turned into cleaned ones, without imputation (works on streams and tables)."""
    v = null_sentinel("value")
    return raw.select(
        "staid",
        "souid",
        "element",
        parse_date_key("date").alias("obs_date"),
        scale_tenths(v).alias("temp_c"),
        "quality",
        "loaded_at",
    )


def start_clean_ingest(
    stream: DataFrame, cleaned_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Validate arriving rows: accepted rows go to the cleaned table, rejected ones to quarantine.

    Both tables are partitioned by element (then micro-batch). No row is
    dropped for arriving late.
    """

    def route(batch: DataFrame, batch_id: int) -> None:
        tagged = with_rejection_reason(batch).cache()
        accepted = cleaned_rows(tagged.where(F.col("reason").isNull()))
        rejected = tagged.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")
        _batch_writer(cleaned_path, ["element"])(accepted, batch_id)
        _batch_writer(quarantine_path, ["element"])(rejected, batch_id)
        tagged.unpersist()

    writer = stream.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written by micro-batches, without its ``batch_id``; empty if nothing was written yet."""
    try:
        return spark.read.schema(f"{schema}, batch_id long").parquet(path).drop("batch_id")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


CLEANED_STREAM_SCHEMA = (
    "staid bigint, souid bigint, obs_date date, temp_c double, quality int, loaded_at timestamp, element string"
)


def start_yearly_means(stream: DataFrame, updates_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep yearly mean temperatures per station, element and year up to date as rows arrive.

    The running sums live in the state store (no watermark, so late rows still
    count); every micro-batch writes the keys it changed, and the latest
    version of each key is the current value.
    """
    valid = stream.withColumn("obs_date", parse_date_key("date")).where(is_valid_reading(date_parsed="obs_date"))
    running = valid.groupBy("staid", "element", F.year("obs_date").alias("year")).agg(
        F.sum("value").alias("sum_tenths"),
        F.count(F.lit(1)).alias("readings"),
        F.max("loaded_at").alias("last_loaded"),
    )
    writer = (
        running.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(updates_path, []))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_yearly_means(updates: DataFrame) -> DataFrame:
    """The latest version of every yearly key from the update log."""
    latest = updates.groupBy("staid", "element", "year").agg(
        F.max_by(F.struct("sum_tenths", "readings", "last_loaded"), "batch_id").alias("_v")
    )
    return latest.select(
        "staid",
        "element",
        "year",
        (F.col("_v.sum_tenths").cast("double") / F.col("_v.readings") / 10.0).alias("temp_c"),
        F.col("_v.readings").alias("readings"),
        F.col("_v.last_loaded").alias("last_loaded"),
    )


def read_update_log(spark: SparkSession, path: str) -> DataFrame:
    """The yearly-mean update log, with its ``batch_id``."""
    return spark.read.schema(
        "staid bigint, element string, year int, sum_tenths bigint, readings bigint, last_loaded timestamp, batch_id long"
    ).parquet(path)


def _start_partials(stream: DataFrame, summarise, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Write ``summarise(batch)`` of every micro-batch under its ``batch_id``; no state is kept."""
    write = _batch_writer(path, [])
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: write(summarise(batch), batch_id)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def delivery_partials(batch: DataFrame) -> DataFrame:
    """Row and late-row counts per one-hour delivery window and station of one batch.

    A row is late when its day ended (midnight UTC after it) more than seven
    days before it was delivered.
    """
    obs_date = parse_date_key("date")
    late = (F.unix_seconds("loaded_at") - day_end_epoch(obs_date)) > 7 * 86400
    return batch.groupBy(F.window("loaded_at", "1 hour").alias("w"), "staid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(obs_date.isNotNull() & late, 1)).alias("late_rows"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "staid", "rows", "late_rows")


def start_delivery_partials(stream: DataFrame, partials_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append per-batch delivery counts; ``delivery_window_counts`` merges them."""
    return _start_partials(stream, delivery_partials, partials_path, checkpoint, available_now)


def delivery_window_counts(partials: DataFrame) -> DataFrame:
    """Rows, distinct stations and late rows per delivery hour, merged from per-batch partials.

    Partials of the same window and station from different batches are summed
    first, so a station is counted once per window.
    """
    per_station = partials.groupBy("window_start", "window_end", "staid").agg(
        F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows")
    )
    return per_station.groupBy("window_start", "window_end").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("stations"),
        F.sum("late_rows").alias("late_rows"),
    )


def day_extremes(batch: DataFrame) -> DataFrame:
    """Highest valid TX and lowest valid TN reading per station and day of one batch."""
    valid = batch.withColumn("obs_date", parse_date_key("date")).where(
        is_valid_reading(date_parsed="obs_date") & F.col("element").isin(TN, TX)
    )
    return valid.groupBy("staid", "element", "obs_date").agg(F.max("value").alias("hi"), F.min("value").alias("lo"))


def start_day_extremes(stream: DataFrame, partials_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append per-batch day extremes; ``record_alerts`` derives the records from them."""
    return _start_partials(stream, day_extremes, partials_path, checkpoint, available_now)


def record_alerts(day_partials: DataFrame) -> DataFrame:
    """Days that broke a station's record so far, in date order, whatever the arrival order.

    For TX a day's value is its highest reading and a record exceeds every
    earlier day; for TN its lowest, below every earlier day. A station's first
    day is no record. The running extreme is a window over one station's days.
    """
    from pyspark.sql import Window

    days = day_partials.groupBy("staid", "element", "obs_date").agg(F.max("hi").alias("hi"), F.min("lo").alias("lo"))
    signed = days.withColumn("v", F.when(F.col("element") == TX, F.col("hi")).otherwise(-F.col("lo")))
    before = Window.partitionBy("staid", "element").orderBy("obs_date").rowsBetween(Window.unboundedPreceding, -1)
    marked = signed.withColumn("_prev", F.max("v").over(before))
    sign = F.when(F.col("element") == TX, 1).otherwise(-1)
    return marked.where(F.col("_prev").isNotNull() & (F.col("v") > F.col("_prev"))).select(
        "staid",
        "element",
        "obs_date",
        (F.col("v") * sign / 10.0).alias("temp_c"),
        (F.col("_prev") * sign / 10.0).alias("previous_c"),
    )
