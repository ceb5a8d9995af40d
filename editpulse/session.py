"""Where jobs keep their intermediate files.

Jobs that write files between stages (bronze, silver and gold tables, stream
checkpoints) place them under the cluster's shared checkpoint folder, named by
the session setting `spark.checkpoint.dir` (or SparkContext.setCheckpointDir).
Only a local-mode session with no such setting gets a fresh temporary folder,
since on a single machine the local disk is the shared storage.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, also registered with the SparkContext so
    DataFrame.checkpoint() can use it."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="editpulse-")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def workspace(spark: SparkSession, label: str) -> str:
    """A new, unused folder path for one run of a job (created by its first write)."""
    return f"{checkpoint_root(spark)}/editpulse/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """df written to a new workspace folder and read back, so that its readers share one computation."""
    path = workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
