"""Longer tables are shuffled into more partitions, so that tasks stay as small."""

from pyspark.sql import functions as F

from isotherm.schema import DAILY_TEMP
from isotherm.sources import tables


def test_partitions_follow_the_length_of_the_table(spark, scratch_dir, monkeypatch):
    columns = [F.col("id").cast(field.dataType).alias(field.name) for field in DAILY_TEMP]
    spark.range(50_000).select(*columns).write.parquet(f"{scratch_dir}/daily_temp.parquet")
    before = {name: spark.conf.get(name, None) for name in tables.PARTITION_CONFS}
    try:
        tables.read_daily_temp(spark, scratch_dir)
        usual = [spark.conf.get(name, None) for name in tables.PARTITION_CONFS]
        monkeypatch.setattr(tables, "TASK_BYTES", 1_000)
        tables.read_daily_temp(spark, scratch_dir)
        long = [int(spark.conf.get(name)) for name in tables.PARTITION_CONFS]
        assert long[0] == long[1] > 50
        monkeypatch.undo()
        tables.read_daily_temp(spark, scratch_dir)
        assert [int(spark.conf.get(name)) for name in tables.PARTITION_CONFS] == long and usual == list(before.values())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
