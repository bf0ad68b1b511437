"""Session helpers: where jobs keep their outputs and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}

# Rows that one task should sort or group at most: some 100 MB of daily readings.
ROWS_PER_TASK = 500_000


def tasks_for(n_rows: int) -> int:
    """How many tasks share ``n_rows``, so that the memory of each stays the same as a table grows."""
    return max(1, -(-n_rows // ROWS_PER_TASK))


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Every executor must be able to read what another one wrote there, so on a
    cluster the setting is required.  Only a ``local`` master may fall back to a
    private temporary folder, made once per session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        folder = tempfile.mkdtemp(prefix="rainpanel-")
        spark.sparkContext.setCheckpointDir(folder)
        _LOCAL_FALLBACK[key] = folder
    return _LOCAL_FALLBACK[key]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Make ``path`` on its file system, unless it is there."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(jvm_path)


def make_file(spark: SparkSession, path: str) -> None:
    """Make an empty file at ``path`` on its file system, replacing an earlier one."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(jvm_path, True).close()


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with scheme and authority, resolved as Spark's own readers do."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.makeQualified(jvm_path).toString()


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/rainpanel/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the re-read copy.

    Reliable checkpoints survive the loss of the executors that computed them,
    unlike cached or locally checkpointed blocks.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
