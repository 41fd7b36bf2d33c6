"""Joins against small tables, broadcast only after their size is measured."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isotherm.session import cut_lineage

# Largest number of rows a lookup table may have to be inlined as literals.
MAX_INLINE_ROWS = 1_000
# Largest number of rows a measured table may have to be broadcast to every task.
MAX_BROADCAST_ROWS = 2_000_000
# Largest estimated size, in bytes, of a measured table that is broadcast.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def inline_map(df: DataFrame, key: str, value: str) -> Column | None:
    """A literal ``key -> value`` map built from a small aggregate, or None if it is large.

    The aggregate runs once; its rows become literals in the plan, so the large
    table it describes is never joined or shuffled. NULL keys are left out.
    """
    rows = df.select(key, value).where(F.col(key).isNotNull()).limit(MAX_INLINE_ROWS + 1).collect()
    if len(rows) > MAX_INLINE_ROWS:
        return None
    if not rows:
        return F.create_map().cast(f"map<string,{df.schema[value].dataType.simpleString()}>")
    pairs: list[Column] = []
    for k, v in rows:
        pairs += [F.lit(k), F.lit(v).cast(df.schema[value].dataType)]
    return F.create_map(*pairs)


# Width in bytes of a value of each fixed-size type; others count 8.
TYPE_BYTES = {"boolean": 1, "byte": 1, "short": 2, "integer": 4, "date": 4, "float": 4}


def value_bytes(value: Column, kind: T.DataType) -> Column:
    """Bytes that a value takes, with the real length of strings, binaries and arrays."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 8
    if isinstance(kind, T.ArrayType):
        return F.coalesce(
            F.aggregate(value, F.lit(8).cast("long"), lambda total, x: total + value_bytes(x, kind.elementType)), F.lit(8)
        )
    if isinstance(kind, T.StructType):
        return sum((value_bytes(value[field.name], field.dataType) for field in kind.fields), F.lit(8).cast("long"))
    return F.lit(TYPE_BYTES.get(kind.typeName(), 8))


def measured(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``small`` materialised once, marked for broadcast only if it is proven small.

    Rows and bytes of the stored table are added up on the executors; beyond
    either bound it is joined with an ordinary shuffle join, so a lookup that
    grows with the data never overwhelms executor memory.
    """
    stored = cut_lineage(small)
    row_bytes = F.lit(16).cast("long")
    for field in stored.schema.fields:
        row_bytes = row_bytes + value_bytes(F.col(f"`{field.name}`"), field.dataType)
    rows, size = stored.agg(F.count(F.lit(1)), F.sum(row_bytes)).first()
    if rows <= max_rows and (size or 0) <= max_bytes:
        return F.broadcast(stored)
    return stored


def join_measured(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str] | str,
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``on``, broadcasting ``small`` when its measured size allows."""
    return big.join(measured(small, max_rows), on=list(on) if not isinstance(on, str) else on, how=how)
