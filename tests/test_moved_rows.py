"""How often long tables are moved between tasks, read off the plans of the jobs."""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import functions as F
from isotherm.schema import DAILY_TEMP
from isotherm.session import checkpoint_root
from isotherm.sinks import keyed
from isotherm.sources.tables import SPLIT_BYTES, read_daily_temp


def _shuffles_after_pairing(df) -> int:
    """Shuffles that follow the step in which day values are handed to the stations around."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    above, found, _ = plan.partition("Generate explode(")
    assert found
    return above.count("Exchange hashpartitioning")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_revised_table_is_not_copied_before_it_is_written(spark, scratch_dir):
    # Made-up readings of one series, of which the second day is revised.
    at = dt.datetime(2024, 1, 1)
    raw = spark.createDataFrame([(1, 1, "TG", 20200101 + i, 50 + i, 0, at) for i in range(3)], DAILY_TEMP)
    table = f"{scratch_dir}/current"
    keyed.create_current(spark, table, raw, buckets=2)
    delivered = raw.where("date = 20200102").select("staid", "souid", "element", "date", F.lit(70).alias("value"), "quality")
    changes = keyed.differences(spark, table, delivered).localCheckpoint()
    copies = set(os.listdir(checkpoint_root(spark).removeprefix("file:")))
    assert keyed.apply_differences(spark, table, changes, F.lit(at)) == 1
    assert set(os.listdir(checkpoint_root(spark).removeprefix("file:"))) == copies
    assert sorted(r.value for r in keyed.read_current(spark, table).collect()) == [50, 52, 70]


def test_observations_are_read_in_small_pieces(spark, tiny_dir):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128MB")
    read_daily_temp(spark, tiny_dir)
    assert int(spark.conf.get("spark.sql.files.maxPartitionBytes").rstrip("b")) == SPLIT_BYTES
