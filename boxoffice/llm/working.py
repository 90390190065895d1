"""Working copies of intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from boxoffice.session import shared_root


def kept(table: DataFrame) -> DataFrame:
    """Compute a small intermediate table once, as a reliable checkpoint that survives lost executors."""
    shared_root(table.sparkSession)
    return table.checkpoint()


def working_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's written files, below the shared folder."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def written(table: DataFrame, name: str) -> DataFrame:
    """Compute a larger intermediate table once, as compressed Parquet in the shared folder."""
    folder = working_folder(table.sparkSession, name)
    table.write.parquet(folder, compression="zstd")
    return table.sparkSession.read.parquet(folder)
