"""Tables of which a job rewrites only the parts that it changes.

A table is divided into parts, such as months or hashes of a key. Spark's partitioned writer puts the new rows of
the changed parts in a folder of their own, ``<table>/run=<run>/part=<part>``, and a small snapshot table says which
run counts for each part of each table. Writing that snapshot is the moment at which a change becomes visible, to
however many parts and tables; until then readers see the state before, and a job that was stopped can start anew.
Parts that a job leaves alone keep their files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators.shape import conform
from tillpoint.sources.snapshots import SnapshotTable


@dataclass
class Staged:
    """Written rows that do not count yet: ``runs`` names the run of each part, None for a part left without rows."""

    table: str
    rows: DataFrame
    runs: dict[str, str | None]


class PartedTables:
    """Tables in parts under one folder, changed together. One job at a time may write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.pointers = SnapshotTable(spark, f"{self.root}/runs")

    def runs(self) -> dict[tuple[str, str], str]:
        """The run that counts, by table and part."""
        if self.pointers.latest() is None:
            return {}
        return {(row["table"], row["part"]): row["run"] for row in self.pointers.read().collect()}

    def _rows(self, table: str, ddl: str, runs: Iterable[tuple[str, str]]) -> DataFrame:
        paths = [f"{self.root}/{table}/run={run}/part={part}" for part, run in sorted(runs)]
        return self.spark.read.schema(ddl).parquet(*paths) if paths else self.spark.createDataFrame([], ddl)

    def read(self, table: str, ddl: str, parts: Sequence[str] | None = None) -> DataFrame:
        """The rows of a table, or of some of its parts only."""
        return self._rows(table, ddl, [(part, run) for (name, part), run in self.runs().items()
                                       if name == table and (parts is None or part in parts)])

    def stage(self, table: str, rows: DataFrame, ddl: str, parts: Sequence[str] | None = None) -> Staged:
        """Writes ``rows`` (the columns of ``ddl`` and ``part``) as the new content of ``parts``, or of the whole
        table; they count once they are committed."""
        if parts is None:
            parts = [part for name, part in self.runs() if name == table]
        run = uuid.uuid4().hex
        folder = f"{self.root}/{table}/run={run}"
        conform(rows, f"{ddl}, part STRING").hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        written = [name.removeprefix("part=") for name in self._folders(folder) if name.startswith("part=")]
        return Staged(table, self._rows(table, ddl, [(part, run) for part in written]),
                      dict.fromkeys(parts) | dict.fromkeys(written, run))

    def stage_part(self, table: str, rows: DataFrame, ddl: str, part: str, replaced: Sequence[str] = ()) -> Staged:
        """Writes ``rows``, without moving them between tasks, as the part ``part``; once committed, it also takes the
        place of the parts ``replaced``."""
        run = uuid.uuid4().hex
        conform(rows, ddl).write.parquet(f"{self.root}/{table}/run={run}/part={part}")
        return Staged(table, self._rows(table, ddl, [(part, run)]), dict.fromkeys(replaced) | {part: run})

    def _folders(self, path: str) -> list[str]:
        context = self.spark.sparkContext
        place = context._jvm.org.apache.hadoop.fs.Path(path)
        found = place.getFileSystem(context._jsc.hadoopConfiguration()).listStatus(place)
        return [status.getPath().getName() for status in found if status.isDirectory()]

    def commit(self, *staged: Staged) -> None:
        """Makes all staged changes count at once."""
        runs = self.runs()
        for change in staged:
            runs.update({(change.table, part): run for part, run in change.runs.items()})
        rows = [(table, part, run) for (table, part), run in sorted(runs.items(), key=lambda item: item[0]) if run]
        self.pointers.commit(self.spark.createDataFrame(rows, "table STRING, part STRING, run STRING").coalesce(1))
