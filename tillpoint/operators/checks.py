"""Data-quality checks as aggregations: repeated keys, orphan references,
null counts, column profiles, schema differences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_text(key: Sequence[str]) -> Column:
    """Key values joined with '|' as text, a null written as NULL."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in key])


def duplicate_keys(df: DataFrame, key: Sequence[str], check_name: str) -> DataFrame:
    """One row per key value held by more than one row (nulls group together)."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(check_name).alias("check_name"), key_text(key).alias("key_text"), "row_count")
    )


def orphans(child: DataFrame, ref: Sequence[str], parent: DataFrame, parent_key: Sequence[str],
            check_name: str) -> DataFrame:
    """One row: child rows whose fully non-null reference matches no parent
    row (``orphan_rows``, repeats included) and their distinct references."""
    ref = list(ref)
    cond = None
    for r in ref:
        c = F.col(r).isNotNull()
        cond = c if cond is None else cond & c
    keys = parent.select(*[F.col(p).alias(r) for p, r in zip(parent_key, ref)]).where(cond).distinct()
    lost = child.select(*ref).where(cond).join(keys, ref, "left_anti")
    return lost.agg(
        F.lit(check_name).alias("check_name"),
        F.count(F.lit(1)).alias("orphan_rows"),
        F.count_distinct(*[F.col(r) for r in ref]).alias("orphan_values"),
    )


def null_counts(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """(table_name, column_name, null_count) for ``columns`` in one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, null_count)"),
    )


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: ordinal, type, null count, table row count, from
    a single aggregation over the table."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(fields)],
    )
    entries = ", ".join(
        f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}', n{i}" for i, f in enumerate(fields)
    )
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(fields)}, {entries}) AS (ordinal, column_name, data_type, null_count)"),
        F.col("__rows").alias("row_count"),
    )
