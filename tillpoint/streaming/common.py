"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillpoint.operators.shape import conform
from tillpoint.session import work_root
from tillpoint.sources.parts import PartedTables, Staged
from tillpoint.sources.schemas import SCHEMAS

#: Bytes of files that one micro-batch takes, unless their number is given.
BATCH_BYTES = 256 * 1024**2
#: So many batches are merged into one part, so many of these parts into a larger one, and so on.
MERGED_PARTS = 16


def stream_table(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A table's files as a stream: ``<table>.parquet`` and numbered ones such
    as ``<table>-001.parquet`` in ``folder``, each a file or a folder of part
    files, read with the declared schema; new files are picked up as they
    land. A micro-batch takes ``files_per_batch`` files, or else as many as
    make up ``BATCH_BYTES``, so many small files don't make many batches."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(f"{folder.rstrip('/')}/{table}{{,-[0-9]*}}.parquet")


def stage_batch(store: PartedTables, table: str, ddl: str, rows: DataFrame, batch_id: int,
                merge: Callable[[DataFrame], DataFrame]) -> Staged:
    """``table`` with the rows of a batch added, staged.

    A batch is written as a part of its own. Every 16th batch is merged with the 15 before it, every 256th with the
    255 before it, and so on: a row is written again only a few times, however many batches come, and a reader finds
    few parts. ``merge`` leaves of all versions of a row those that count; readers apply it to the whole table. It
    must give the same for rows that come twice, so a replayed batch changes nothing.
    """
    merged = 1
    while (batch_id + 1) % (merged * MERGED_PARTS) == 0:
        merged *= MERGED_PARTS
    first = batch_id + 1 - merged
    earlier = [part for name, part in store.runs() if name == table and int(part) >= first]
    if earlier:
        rows = merge(store.read(table, ddl, earlier).union(conform(rows, ddl)))
    return store.stage_part(table, rows, ddl, str(first), earlier)


def job_root(spark: SparkSession, folder: str, job: str) -> str:
    """Folder of a streaming job's checkpoint and tables, keyed by its input folder."""
    digest = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/tillpoint/streams/{digest}/{job}"


def run_available(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
                  name: str | None = None) -> None:
    """Process everything available now through ``on_batch`` and stop; the
    checkpoint records finished batches so a rerun resumes after them."""
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer.trigger(availableNow=True).start().awaitTermination()


@dataclass
class StreamJob:
    """A streaming job: its input stream, checkpoint, batch update and the
    reader of its result table."""

    stream: DataFrame
    checkpoint: str
    on_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    def run_available(self) -> DataFrame:
        """Process what has landed, stop, and return the result table."""
        run_available(self.stream, self.checkpoint, self.on_batch)
        return self.result()

    def start(self, interval: str = "1 minute", name: str | None = None) -> StreamingQuery:
        """Keep running, one micro-batch per ``interval``; returns the query."""
        writer = self.stream.writeStream.foreachBatch(self.on_batch).option("checkpointLocation", self.checkpoint)
        if name:
            writer = writer.queryName(name)
        return writer.trigger(processingTime=interval).start()
