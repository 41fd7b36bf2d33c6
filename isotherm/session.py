"""Where jobs keep intermediate tables, and how they cut long lineages.

Intermediate tables live under the shared folder that the cluster names in
``spark.checkpoint.dir``. On a local session without that setting a fresh
temporary folder is used instead, since a local session is its own cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on shared storage; "
                "intermediate tables cannot live on one machine's disk"
            )
        configured = tempfile.mkdtemp(prefix="isotherm-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder for one table."""
    return f"{checkpoint_root(spark)}/tables/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str = "stored") -> DataFrame:
    """``df`` written once as a Parquet table under the checkpoint folder, and read from there.

    For tables as long as the observations: their columns compress to a small part of
    the rows that ``cut_lineage`` keeps.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the checkpoint folder and continue from the copy.

    Used between rounds of iterative jobs so that plans do not grow with the
    number of rounds, and so that a lost executor does not recompute every
    earlier round.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
