"""Fresh output folders in the cluster's shared checkpoint location.

Jobs that write reports or intermediate tables need a folder every executor
can reach. That is the folder the cluster names in ``spark.checkpoint.dir``;
on a cluster it is read from the session and never replaced by a
machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster the folder must be configured (``spark.checkpoint.dir``) and
    this raises if it is not. A single-machine ``local`` session without one
    gets a fresh temporary folder, since there every task shares the disk.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if not path and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="castbook-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write intermediate "
            "tables need a folder shared by all executors"
        )
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A path that does not exist yet, under the shared folder, for one run's output."""
    return f"{shared_dir(spark)}/castbook/{label}-{uuid.uuid4().hex}"


class RoundTables:
    """Writes the state of each round of an iterative job as a Parquet table.

    Reading a round back from files cuts the lineage (a lost executor costs
    one round) and gives the next round's planner the real size of the state,
    not an estimate compounded over every earlier round. Folders of rounds
    that are no longer needed are removed; they were made by this object in
    this run, under a folder of its own.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_output_dir(spark, label)
        self._count = 0
        self._live: list[str] = []

    def save(self, df, keep: int = 2):
        """Writes ``df``, returns it read back, and drops rounds older than ``keep``."""
        path = f"{self.root}/round-{self._count:06d}"
        self._count += 1
        df.write.mode("errorifexists").parquet(path)
        self._live.append(path)
        while len(self._live) > keep:
            self._remove(self._live.pop(0))
        return self.spark.read.parquet(path)

    def keep_forever(self, df, name: str):
        """Writes ``df`` once under ``name`` and returns it read back; never removed."""
        path = f"{self.root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def _remove(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(hpath, True)
