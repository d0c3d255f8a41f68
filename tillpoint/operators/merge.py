"""Batch changes to keyed tables as DataFrame transforms.

Each function returns the new table as a DataFrame; writing it as a new
snapshot version makes the change atomic. Key checks run as Spark
aggregations (never a collect of the keys) and raise before anything is
written, so a refused batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.ordering import number_rows


class BatchRejected(ValueError):
    """A batch failed a key check; the table was left unchanged."""


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that occur in more than one row (nulls compare equal)."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def require_unique(batch: DataFrame, key: Sequence[str], what: str = "batch") -> None:
    """Raise :class:`BatchRejected` when ``batch`` holds a key twice."""
    if not repeated_keys(batch, key).isEmpty():
        raise BatchRejected(f"{what} repeats a key on {list(key)}")


def require_absent(batch: DataFrame, existing: DataFrame, key: Sequence[str], what: str = "batch") -> None:
    """Raise :class:`BatchRejected` when a batch key is already in ``existing``."""
    if not batch.select(*key).join(existing.select(*key), list(key), "left_semi").isEmpty():
        raise BatchRejected(f"{what} holds keys that already exist on {list(key)}")


def _null_safe_on(left: DataFrame, right: DataFrame, key: Sequence[str]) -> Column:
    cond = None
    for k in key:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert(existing: DataFrame, batch: DataFrame, key: Sequence[str],
           on_match: Mapping[str, Column], on_insert: Mapping[str, Column]) -> DataFrame:
    """MERGE: existing rows whose key is in the batch take ``on_match``
    values (expressions over batch columns prefixed ``b_`` and existing
    columns); batch rows with a new key are inserted with ``on_insert``
    values (expressions over ``b_`` columns); other rows stay.

    ``existing`` may hold a key more than once (every such row is updated);
    the batch must be unique on the key (checked by the caller).
    """
    key = list(key)
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in batch.columns])
    on = None
    for k in key:
        c = existing[k] == b[f"b_{k}"]
        on = c if on is None else on & c
    matched_or_kept = existing.join(b, on, "left")
    hit = F.col(f"b_{key[0]}").isNotNull()
    updated = matched_or_kept.select(
        *[
            (F.when(hit, on_match[c]).otherwise(F.col(c)) if c in on_match else F.col(c)).alias(c)
            for c in existing.columns
        ]
    )
    fresh = b.join(existing.select(*[F.col(k).alias(f"b_{k}") for k in key]), [f"b_{k}" for k in key], "left_anti")
    inserted = fresh.select(*[on_insert[c].alias(c) for c in existing.columns])
    return updated.unionByName(inserted)


def with_new_ids(rows: DataFrame, start_after: Column, order: Sequence[Column], id_col: str) -> DataFrame:
    """Give ``rows`` ids ``start_after + 1, + 2, ...`` in ``order``."""
    numbered = number_rows(rows, order, "_pos")
    return numbered.withColumn(id_col, (start_after + F.col("_pos")).cast("bigint")).drop("_pos")


def update_by_key(existing: DataFrame, changes: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Rows whose key is in ``changes`` take its ``values``; nothing is
    inserted or deleted."""
    c = changes.select(*[F.col(k).alias(f"c_{k}") for k in key], *[F.col(v).alias(f"c_{v}") for v in values])
    on = None
    for k in key:
        cond = existing[k] == c[f"c_{k}"]
        on = cond if on is None else on & cond
    joined = existing.join(c, on, "left")
    hit = F.col(f"c_{key[0]}").isNotNull()
    return joined.select(
        *[(F.when(hit, F.col(f"c_{col}")).otherwise(F.col(col)) if col in values else F.col(col)).alias(col)
          for col in existing.columns]
    )


def delete_by_key(existing: DataFrame, doomed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Remove rows whose key equals a key of ``doomed`` (nulls compare equal)."""
    d = doomed.select(*key).distinct()
    return existing.join(d, _null_safe_on(existing, d, key), "left_anti")
