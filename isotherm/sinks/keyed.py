"""The current observations: one row per station, source, element and day, kept up to date in place.

Series are spread over a fixed number of buckets. An update writes only the buckets
whose series changed and then commits them; every other bucket stays as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators.quality import KEY, RAW_COLUMNS, latest_observations
from isotherm.schema import DAILY_TEMP
from isotherm.sinks.ledger import commit, commits, new_folder
from isotherm.sinks.writers import write_table

BUCKETS = 64


def bucket_of(buckets: int) -> Column:
    """The bucket of a row. A series lies in one bucket, the sources of a station in many."""
    return F.pmod(F.xxhash64("staid", "souid", "element"), F.lit(buckets)).cast("int")


def _write(spark: SparkSession, table: str, rows: DataFrame, buckets: list[int]) -> None:
    folder = new_folder(table)
    write_table(rows, folder, ["bucket"])
    commit(spark, table, ",".join(map(str, buckets)), folder)


def create_current(spark: SparkSession, table: str, raw: DataFrame, buckets: int = BUCKETS) -> None:
    """Starts the table from raw observations; the latest delivery of each key is kept."""
    rows = latest_observations(raw).withColumn("bucket", bucket_of(buckets))
    _write(spark, table, rows, list(range(buckets)))


def _placed(spark: SparkSession, table: str) -> tuple[DataFrame, int]:
    """All current rows with their bucket, and the number of buckets."""
    done = commits(spark, table)
    holder = {int(bucket): entry.folder for entry in done for bucket in entry.mark.split(",")}
    schema = f"{DAILY_TEMP.simpleString()[7:-1].replace(':', ' ')}, bucket int"
    rows = None
    for folder in dict.fromkeys(holder.values()):
        own = [bucket for bucket, name in holder.items() if name == folder]
        part = spark.read.schema(schema).parquet(folder).where(F.col("bucket").isin(own))
        rows = part if rows is None else rows.union(part)
    if rows is None:
        raise ValueError(f"{table} holds no current observations yet")
    return rows, len(holder)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current observations, with the raw columns."""
    return _placed(spark, table)[0].select(*RAW_COLUMNS)


def differences(spark: SparkSession, table: str, delivered: DataFrame) -> DataFrame:
    """What ``delivered``, with one row per key, would add to the table or revise in it.

    Besides the key there are ``change`` (``added`` or ``revised``) and the values and
    quality codes before and after. Equal rows and rows that were not delivered give none.
    """
    rows, _ = _placed(spark, table)
    old = rows.select(*KEY, F.lit(True).alias("known"), F.col("value").alias("old_value"), F.col("quality").alias("old_quality"))
    new = delivered.select(*KEY, F.col("value").alias("new_value"), F.col("quality").alias("new_quality"))
    same = F.col("old_value").eqNullSafe(F.col("new_value")) & F.col("old_quality").eqNullSafe(F.col("new_quality"))
    change = F.when(F.col("known").isNull(), "added").when(~same, "revised")
    columns = ["change", "old_value", "new_value", "old_quality", "new_quality"]
    return new.join(old, KEY, "left").withColumn("change", change).where("change is not null").select(*KEY, *columns)


def apply_differences(spark: SparkSession, table: str, changes: DataFrame, loaded_at: Column) -> int:
    """Puts the new values of ``changes`` into the table; returns how many buckets were written anew."""
    rows, buckets = _placed(spark, table)
    changes = changes.withColumn("bucket", bucket_of(buckets))
    touched = sorted(row.bucket for row in changes.select("bucket").distinct().collect())
    if touched:
        new = changes.select(*KEY, F.col("new_value").alias("value"), F.col("new_quality").alias("quality"), loaded_at.alias("loaded_at"), "bucket")
        kept = rows.where(F.col("bucket").isin(touched)).join(changes.select(*KEY), KEY, "left_anti")
        _write(spark, table, kept.unionByName(new), touched)
    return len(touched)
