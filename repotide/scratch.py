"""Intermediate results in the cluster's shared checkpoint directory.

Data materialized here survives executor loss.
"""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count


def get_shared_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = context.getCheckpointDir()
    if configured_dir and configured_dir.rpartition("://")[2].strip("/") not in (
        current_dir or ""
    ):
        context.setCheckpointDir(configured_dir)
    elif not current_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="repotide-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def keep(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage, for reuse across several plans."""
    get_shared_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def keep_as_table(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize like :func:`keep`, but as Parquet, so the planner gets accurate size statistics.

    A checkpoint inherits its plan's size estimate, and estimates multiply at every join. With
    iterative self-joins they grow until planning takes longer than execution.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that Spark collects during the next action on the DataFrame."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_columns), observation


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame with :func:`keep` and count its rows in the same pass."""
    observed_df, observation = observe_metrics(rows, rows=count("*"))
    return keep(observed_df), observation.get["rows"]
