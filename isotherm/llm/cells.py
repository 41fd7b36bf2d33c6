"""Brings rows with equal keys together in groups of bounded size, however common a key is."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.arrow import bound_batches
from isotherm.operators.joins import measured

PARTS = ["left_part", "right_part"]


def _own_part(row: Sequence[str], parts: Column) -> Column:
    return F.pmod(F.xxhash64(*row), parts).cast("long")


def _every_part(parts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))


def meet(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    rows_by: tuple[str, str],
    most_rows: tuple[int, int],
) -> DataFrame:
    """What ``compare`` returns for the rows of both tables that share a key, each pair of rows seen once.

    Keys with more than about ``most_rows`` rows on a side are cut into parts, by a
    hash of the columns ``rows_by``, and every part of one side meets every part of
    the other. A common key so becomes many small groups instead of one large one.
    Rows whose key the other side lacks are left out before anything is shuffled by key.
    """
    bound_batches(left.sparkSession)
    # New names for all columns: both tables may come from the same one.
    left, right = (table.select(*(F.col(name).alias(name) for name in table.columns)) for table in (left, right))
    sizes = left.groupBy(*keys).agg(F.count("*").alias("n_left"))
    sizes = sizes.join(right.groupBy(*keys).agg(F.count("*").alias("n_right")), list(keys))
    parts = [F.ceil(F.col(n) / most).alias(f"{n}_parts") for n, most in zip(("n_left", "n_right"), most_rows, strict=True)]
    sizes = measured(sizes.select(*keys, *parts))
    lefts = left.join(sizes, list(keys)).select(
        *left.columns, _own_part([rows_by[0]], F.col("n_left_parts")).alias(PARTS[0]), _every_part(F.col("n_right_parts")).alias(PARTS[1])
    )
    rights = right.join(sizes, list(keys)).select(
        *right.columns, _own_part([rows_by[1]], F.col("n_right_parts")).alias(PARTS[1]), _every_part(F.col("n_left_parts")).alias(PARTS[0])
    )
    group = [*keys, *PARTS]
    return lefts.groupBy(*group).cogroup(rights.groupBy(*group)).applyInArrow(compare, schema)
