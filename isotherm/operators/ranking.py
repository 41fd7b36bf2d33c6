"""Consecutive positions over a whole table without gathering it into one task.

A window without a partition (``row_number().over(Window.orderBy(...))``)
moves every row to a single task. Here the table is sorted with Spark's range
partitioning, each row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the upper bits, position in
the lower 33 bits), and the offset of each partition comes from a table with one
row per partition. The sorted table is materialised first, so positions stay
stable if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.session import cut_lineage

_LOW_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... following ``order``, which must be a total order."""
    tagged = cut_lineage(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_id"), _LOW_BITS)
    local = F.col("_id").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    counts = sorted(
        (r["_part"], r["_n"])
        for r in tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    offsets: list[Column] = []
    running = 0
    for p, n in counts:
        offsets += [F.lit(p), F.lit(running)]
        running += n
    offset = F.create_map(*offsets)[part] if offsets else F.lit(0)
    return tagged.withColumn(name, (offset + local + 1).cast("int")).drop("_id")
