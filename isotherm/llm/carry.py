"""Lets an operator use any column names it likes, whatever columns its input has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CARRIED = "carried"


def set_aside(df: DataFrame, used: Sequence[str]) -> DataFrame:
    """``df`` with the columns ``used``, and all others inside one column that is only passed on."""
    others = [F.col(f"`{name}`").alias(f"c{k}") for k, name in enumerate(df.columns) if name not in used]
    return df.select(*dict.fromkeys(used), F.struct(F.lit(0).alias("none"), *others).alias(CARRIED))


def bring_back(rows: DataFrame, df: DataFrame, used: Sequence[str], added: Sequence[str] = ()) -> DataFrame:
    """``rows`` of ``set_aside(df, used)`` with the columns of ``df`` in their order, then those in ``added``.

    An added column takes the place of one of ``df`` with its name.
    """
    own = [
        F.col(name) if name in used else F.col(f"{CARRIED}.c{k}").alias(name)
        for k, name in enumerate(df.columns)
        if name not in added
    ]
    return rows.select(*own, *added)
