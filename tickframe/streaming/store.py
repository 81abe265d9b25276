"""Versioned Parquet tables for upserts on plain shared storage.

A table is a folder of versions `v=<n>/attempt-<id>`; an attempt counts once
its `_SUCCESS` marker exists, and the table is the committed attempt of the
highest version. Nothing is ever overwritten or deleted: a writer that dies
midway leaves an uncommitted attempt that readers ignore, and committing a
version that is already committed is a no-op, which makes replayed stream
batches idempotent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    """A table stored as numbered, append-only Parquet versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.path).getFileSystem(conf)

    def _list(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]

    def _committed_attempt(self, version: int) -> str | None:
        vdir = f"{self.path}/v={version}"
        for name in sorted(self._list(vdir)):
            if name.startswith("attempt-") and self._fs.exists(self._Path(f"{vdir}/{name}/_SUCCESS")):
                return f"{vdir}/{name}"
        return None

    def versions(self) -> list[int]:
        """Committed version numbers in ascending order."""
        out = []
        for name in self._list(self.path):
            if name.startswith("v=") and name[2:].isdigit() and self._committed_attempt(int(name[2:])):
                out.append(int(name[2:]))
        return sorted(out)

    def read_version(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self._committed_attempt(version))

    def read(self) -> DataFrame | None:
        """The latest committed version, or None for an empty table."""
        return self.read_before(None)

    def read_before(self, version: int | None) -> DataFrame | None:
        """The latest committed version below `version` (None: of all), or None."""
        numbers = [int(n[2:]) for n in self._list(self.path) if n.startswith("v=") and n[2:].isdigit()]
        for v in sorted(numbers, reverse=True):
            if (version is None or v < version) and self._committed_attempt(v):
                return self.read_version(v)
        return None

    def read_all(self) -> DataFrame | None:
        """The rows of all committed versions together, or None for an empty table."""
        paths = [self._committed_attempt(v) for v in self.versions()]
        return self.spark.read.parquet(*paths) if paths else None

    def is_committed(self, version: int) -> bool:
        return self._committed_attempt(version) is not None

    def commit(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write `df` as `version` (default: the next one) and return the stored table.

        When that version is already committed, nothing is written and the
        stored version is returned.
        """
        if version is None:
            vs = self.versions()
            version = vs[-1] + 1 if vs else 0
        if not self.is_committed(version):
            target = f"{self.path}/v={version}/attempt-{uuid.uuid4().hex[:12]}"
            df.write.mode("errorifexists").parquet(target)
        return self.read_version(version)
