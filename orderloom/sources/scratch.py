"""Scratch storage for intermediate results, in a shared directory that survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.files import Folder
from orderloom.sources.tables import write_parquet

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without one."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return spark_context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under this Spark application's directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_scratch_root(spark)}/orderloom-{app_id}/{prefix}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and return a DataFrame backed by the written files.

    This truncates the lineage like a checkpoint, and also gives downstream steps column pruning
    and accurate size statistics for join planning.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    materialized_df = write_parquet(rows, path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete `materialize` results that are no longer needed, such as earlier loop iterations."""
    for df in materialized_dfs:
        Folder(df.sparkSession, _materialized_paths.pop(df)).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the `with` block. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
