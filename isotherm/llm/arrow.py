"""Computed columns added to a DataFrame by batch functions that run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Rows of whole texts that go to a Python worker at once.
BATCH_ROWS = 1_000


def bound_batches(spark: SparkSession) -> None:
    """Lowers the session's Arrow batch size to ``BATCH_ROWS`` if it is larger or unlimited.

    Each batch is held in the executor's and the worker's memory at the same time.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS_CONF)) <= BATCH_ROWS:
        spark.conf.set(BATCH_ROWS_CONF, BATCH_ROWS)


def with_batch_columns(
    df: DataFrame,
    inputs: Sequence[str],
    fields: Sequence[T.StructField],
    start: Callable[[], Callable[..., Sequence[pa.Array]]],
    drop: Sequence[str] = (),
) -> DataFrame:
    """``df`` with the columns ``fields`` computed batch by batch from the columns ``inputs``.

    ``start`` runs once per task and returns the function that turns the input
    arrays of one batch into the new arrays. All other columns pass through, except
    those in ``drop``; an existing column with the name of a new one is replaced.
    """
    bound_batches(df.sparkSession)
    new_names = {field.name for field in fields}.union(drop)
    kept = [field for field in df.schema.fields if field.name not in new_names]
    kept_names = [field.name for field in kept]
    input_names = list(inputs)
    out_names = kept_names + [field.name for field in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            new = compute(*(batch.column(name) for name in input_names))
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept_names), *new], names=out_names)

    return df.mapInArrow(run, T.StructType([*kept, *fields]))
