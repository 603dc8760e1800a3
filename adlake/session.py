"""Session-level settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return base.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one job run's outputs."""
    return f"{shared_dir(spark)}/adlake/{name}-{uuid.uuid4().hex[:12]}"


def written_once(rows: DataFrame, name: str) -> DataFrame:
    """Rows that are read several times, written once to the shared folder and read back, so that a lost executor
    costs no recomputation."""
    path = fresh_location(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
