"""Materialize intermediate results on shared storage so that they survive executor loss.

Everything is written under the directory configured in ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
import uuid
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's shared directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _get_local_folder(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every node of {master} can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="colophon-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a path in the shared directory, unique across calls, sessions and applications."""
    return f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_observed(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute numeric aggregates in the same pass (0 for empty input)."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    checkpointed_df = checkpoint(df.observe(observation, *metric_cols))
    return checkpointed_df, {
        name: value or 0 for name, value in observation.get.items()
    }


def checkpoint_measured(df: DataFrame, metric: Column) -> tuple[DataFrame, int | float]:
    """Call ``checkpoint_observed`` with a single aggregate."""
    checkpointed_df, values = checkpoint_observed(df, metric=metric)
    return checkpointed_df, values["metric"]


def checkpoint_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows in the same pass."""
    return checkpoint_measured(df, count("*"))


def write_scratch(df: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage by writing ``df`` to the shared directory as Parquet and reading it back.

    This costs more than a checkpoint, but enables column pruning downstream and gives the optimizer
    the actual table size instead of an estimate derived from upstream joins.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
