"""Session helpers: shared working folders, stored paths and small inputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.
    Only a local-mode session without the setting gets a private folder,
    which is then registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate "
            "tables need a shared folder on a cluster"
        )
    folder = tempfile.mkdtemp(prefix="sanitas-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    root = checkpoint_root(spark)
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``NAME.parquet`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a frame held in fewer partitions than the cluster has cores over all cores.

    Used before CPU-heavy row-wise work: a small input stored as one file or
    row group is otherwise parsed by a single task.  A large input already has
    at least one partition per core and is returned unchanged, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_if_present(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing was written there yet.

    Any other failure to read is raised.
    """
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)
