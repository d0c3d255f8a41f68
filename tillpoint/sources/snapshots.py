"""Versioned snapshot tables on plain files.

A table is a folder of versions ``v=00000001``, ``v=00000002``, ... Each
version is one complete Parquet write; Spark's file commit protocol writes the
``_SUCCESS`` marker only after every task's output is in place, so a version
without the marker is an interrupted write and is never read. A reader takes
the newest committed version, so it sees either the old or the new table,
never part of a change. A version is never overwritten: a new commit always
takes a number above every existing folder, committed or not.

This gives atomic replacement of small and medium tables (configuration,
targets, payouts) without a table format; for very large fact tables a
transactional table format with ``MERGE INTO`` is the better home.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


class SnapshotTable:
    """A table kept as numbered, complete versions under ``root`` (see the module notes)."""

    def __init__(self, spark: SparkSession, root: str, partition_by: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = list(partition_by)

    # File-system access goes through Hadoop's FileSystem so the same code
    # works on local disk, HDFS and object stores.
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(conf), path, jvm

    def _version_dirs(self) -> list[tuple[int, bool]]:
        fs, root, jvm = self._fs()
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                committed = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
                found.append((int(name[len(_PREFIX):]), committed))
        return sorted(found)

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        return [v for v, ok in self._version_dirs() if ok]

    def latest(self) -> int | None:
        vs = self.versions()
        return vs[-1] if vs else None

    def path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:08d}"

    def read(self, version: int | None = None) -> DataFrame:
        version = self.latest() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.path(version))

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version; returns its number."""
        existing = self._version_dirs()
        version = (existing[-1][0] + 1) if existing else 1
        writer = df.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.path(version))
        return version
