"""Scratch space in the cluster's shared checkpoint folder, where intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from pacesetter.storage.folder import Folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create an empty folder that every executor can access. It is deleted when the application exits."""
    return _get_shared_root(spark).create_temporary(
        f"pacesetter-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This truncates its lineage, avoids recomputation on reuse, and gives Spark accurate size statistics for choosing
    between a broadcast join and a shuffle join.
    """
    spark = df.sparkSession
    path = (create_scratch_folder(spark, purpose) / "rows").path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> Folder:
    """Return the checkpoint folder. If none is set, fall back to the system temp folder in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Folder(spark, f"file:{tempfile.gettempdir()}")
