"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_SHUFFLE_OPERATOR_PATTERN = re.compile(
    r"^[ :+-]*(?:Aggregate|Sort|Window|Join(?!.*strategy=broadcast))\b", re.MULTILINE
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder inside the one that ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave that setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not base_dir:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            base_dir = tempfile.mkdtemp(prefix="millrace-")
        sc.setCheckpointDir(base_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_if_shuffled(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` only if its plan requires a shuffle. A plain scan is cheaper to repeat than to checkpoint."""
    return (
        checkpoint(df)
        if _SHUFFLE_OPERATOR_PATTERN.search(
            df._jdf.queryExecution().optimizedPlan().toString()
        )
        else df
    )


def attach_observation(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach an ``Observation`` that computes the named aggregates during the next action on the returned DataFrame."""
    observation = Observation()
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.observe(observation, *agg_exprs), observation


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute the named aggregates in a single pass."""
    observed_df, observation = attach_observation(df, **aggregates)
    return checkpoint(observed_df), observation.get


def checkpoint_as_table(df: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage by writing ``df`` as Parquet to the checkpoint directory and reading it back.

    A regular checkpoint inherits its plan's size estimate, and joins multiply estimates. Iterative
    self-joins must use this instead, or query planning alone takes exponential time.
    """
    path = scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
