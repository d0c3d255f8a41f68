"""Loading the source tables with their explicit schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillpoint.sources.schemas import SCHEMAS


class Tables:
    """The source tables of one data set, read lazily by name.

    Example: ``Tables(spark, "/data/pos")`` reads ``/data/pos/bills.parquet``
    and so on; ``Tables(spark, "/data/pos", frames={"bills": curated},
    bills_are_current=True)`` points the reports at a curated bill table.

    A table is read from ``{folder}/{name}.parquet`` with its declared schema;
    ``frames`` may supply DataFrames that take the place of files (hand-made
    inputs, or tables another job produced). Reads are cached per instance so
    a report that uses a table twice plans one scan node per use but one
    schema resolution.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None, fmt: str = "parquet",
                 bills_are_current: bool = False):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._supplied = frozenset(self._frames)
        # True when ``bills`` is already the curated current-bill table (the
        # output of the bill ingest): reports then skip the version selection
        # and its shuffle, and month partitions prune the window.
        self.bills_are_current = bills_are_current

    def path(self, name: str) -> str:
        if self.folder is None:
            raise KeyError(f"table {name!r} was not supplied and no folder is set")
        return f"{self.folder}/{name}.{self.fmt}"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            reader = self.spark.read.format(self.fmt)
            if name in SCHEMAS:
                reader = reader.schema(SCHEMAS[name])
            self._frames[name] = reader.load(self.path(name))
        return self._frames[name]

    __getitem__ = table

    def stored(self, name: str) -> DataFrame:
        """The table with the columns and types it has, not those declared."""
        if name in self._supplied:
            return self._frames[name]
        return self.spark.read.format(self.fmt).load(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def register_views(self, names=None, prefix: str = "") -> list[str]:
        """Register the tables as temporary views (``{prefix}{name}``) so they
        can be queried with ``spark.sql``; returns the view names."""
        from tillpoint.sources.schemas import SCHEMAS

        registered = []
        for name in names or SCHEMAS:
            view = f"{prefix}{name}"
            self.table(name).createOrReplaceTempView(view)
            registered.append(view)
        return registered

    def with_frames(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.folder, merged, self.fmt, self.bills_are_current)


def load_tables(spark: SparkSession, source) -> Tables:
    """``source`` is a folder of ``<table>.parquet`` files or a Tables object."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, str(source))
