"""Distributed row numbering under a global order.

``row_number() OVER (ORDER BY ...)`` without a partition runs in one task.
Here the rows are range-partitioned and sorted by Spark's distributed sort,
each row takes its position inside its partition from
``monotonically_increasing_id`` (partition index in the upper bits), and the
offset of each partition is a running total over the per-partition counts,
a frame with one row per partition.

The sorted, tagged rows are checkpointed to the shared checkpoint folder
before they are counted and joined: the two uses must see exactly the same
partitions, and recomputing a range partitioning can place rows differently
(its sample depends on the order in which shuffle blocks arrive).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.session import work_root

_ROW_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_no") -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in ``order``.

    ``order`` should be a total order over the rows (end it with a unique
    key) so that the numbering is deterministic. Runs one job to
    materialise the sorted rows.
    """
    work_root(df.sparkSession)  # makes sure a checkpoint folder is set
    ids = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ids = ids.withColumn("_pid", F.shiftright("_mid", _ROW_BITS)).checkpoint(eager=True)
    counts = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    mask = (1 << _ROW_BITS) - 1
    return (
        ids.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
        .withColumn(name, F.col("_off") + F.col("_mid").bitwiseAND(F.lit(mask)) + F.lit(1))
        .drop("_mid", "_pid", "_off")
    )
