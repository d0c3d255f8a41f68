"""Output shaping: column order and declared types, ranked top-n."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns of a DDL schema in its order, cast to its types."""
    schema = StructType.fromDDL(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-n followed by one
    merge of at most ``n`` rows per partition, so only the survivors reach a
    single task; the rank window then runs over those ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
