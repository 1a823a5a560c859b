"""Where jobs keep stages and checkpoints.

Checkpoints and job stages must live on storage every executor can reach.
The cluster names that place in ``spark.checkpoint.dir``; this module reads
it from the session. Only a local-mode session without that setting gets a
fresh private folder, so that notebooks and tests work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of the session.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    SparkContext). When neither exists and Spark runs in local mode, a new
    folder is created and registered; on a cluster a missing setting is an
    error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="nextword-checkpoints-"))
    else:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (e.g. on HDFS or an object "
            "store) so that stages and checkpoints survive executor loss")
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/nextword-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    Used where several branches of a plan consume the same aggregate: they
    then scan the stored table instead of recomputing it, and the lineage is
    cut, so a lost executor does not force the upstream stages to rerun.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
