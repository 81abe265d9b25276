"""Shared storage for written tables and lineage cuts.

Jobs that write tables or cut lineage use the folder the cluster names in
`spark.checkpoint.dir`, which must be storage every executor can reach. Each
run writes below a fresh sub-folder, so reruns never clash.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is set."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster to share with; a fresh
        # folder of its own is enough.
        import tempfile

        d = tempfile.mkdtemp(prefix="tickframe-")
        spark.sparkContext.setCheckpointDir(d)
    if not d:
        raise RuntimeError(
            "set spark.checkpoint.dir (shared storage) or call "
            "spark.sparkContext.setCheckpointDir before running this job"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A new folder for one run of `job`, below `out_dir` or the checkpoint folder."""
    base = out_dir or os.path.join(checkpoint_dir(spark), "tickframe")
    return os.path.join(base, f"{job}-{uuid.uuid4().hex[:12]}")


def kept_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """The folder of a job that continues from its stored state.

    With `out_dir` every run of the job finds the same folder; without, each run starts anew.
    """
    return os.path.join(out_dir, job) if out_dir else run_dir(spark, job)


def table_state(spark: SparkSession, path: str) -> tuple:
    """Path, size and time of change of every file of a table; another state means other rows."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def materialize(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write `df` as Parquet at `path` and read it back with its schema, cutting its lineage."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers, once per application.

    The package is zipped in memory, written below the shared checkpoint
    folder through the Hadoop file system (so any shared store works) and
    registered with `addPyFile`.
    """
    import io
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = os.path.join(run_dir(spark, "package"), "tickframe.zip")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(path, False)
    out.write(bytearray(buf.getvalue()))
    out.close()
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def reuse(df: DataFrame) -> DataFrame:
    """Checkpoint a small derived table that several branches of a job read.

    The rows go to the shared checkpoint folder, so each branch reads them
    instead of recomputing them from the raw input, and a lost executor
    costs a re-read rather than a recomputation.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
