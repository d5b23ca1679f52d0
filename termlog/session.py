"""Session helpers: the shared checkpoint folder and per-run scratch folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster it must be set (a folder every executor can reach). Only a
    local-mode session without it gets a fresh local folder, which is then also
    registered as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    root = tempfile.mkdtemp(prefix="termlog-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make `DataFrame.checkpoint()` write under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run's files."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` under the shared checkpoint folder and cut its lineage,
    so later actions read the same rows even if recomputation would differ."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class RoundStore:
    """Tables of the rounds of an iterative job, under the shared checkpoint folder.

    Writing a round and reading it back cuts the lineage with one job. Only the
    last two rounds are kept (the newest may still be compared with the one
    before); older rounds, made by this same run, are removed as it goes. The
    newest round backs the returned result, so it stays in place.
    """

    def __init__(self, spark: SparkSession, name: str, keep: int = 2):
        self.spark = spark
        self.root = scratch_dir(spark, name)
        self.keep = keep
        self.paths: list[str] = []

    def put(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/round-{len(self.paths):05d}"
        df.write.mode("errorifexists").parquet(path)
        self.paths.append(path)
        if len(self.paths) > self.keep:
            self._delete(self.paths[-self.keep - 1])
        return self.spark.read.parquet(path)

    def _delete(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        hp = jvm.org.apache.hadoop.fs.Path(path)
        hp.getFileSystem(conf).delete(hp, True)
