"""Store intermediate data in the cluster's shared directory so that it survives executor loss."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from coverbook.sources.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory for intermediate data, setting the checkpoint directory if unset.

    If none is configured, fall back to a temporary directory, but only in local mode, where all
    tasks share one disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="coverbook-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in the shared directory that lasts for the application's lifetime."""
    shared_dir = get_shared_folder(spark)
    return FileSystem(spark, shared_dir).make_temporary_folder(shared_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back.

    This is slightly more expensive than :func:`materialize`, but gives downstream plans accurate
    size statistics and column pruning.
    """
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
