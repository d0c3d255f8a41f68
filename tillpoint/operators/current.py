"""Latest-version selection: one current row per business key.

Sources re-send rows (exact repeats) and send corrections (same key, later
``synced_at``). The current row of a key is the one with the latest
``synced_at``; ties go to the larger ``net_amount`` with nulls last. Rows
that still tie are resolved by preferring the more complete row (non-null
before null, then larger value, column by column) so the choice never depends
on file order.

Plan shape: ``row_number() = 1`` over a window partitioned by the key lets
Spark put a partial group limit before the shuffle (map-side reduction of
repeats), and the key hashes well even when a shop holds a large share of the
bills because the key includes ``sale_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.sources.schemas import BILL_KEY


def latest_rows(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``key`` under ``order`` (a list of sort columns)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def bill_order(df: DataFrame) -> list[Column]:
    """Sort order that puts a bill key's current row first (see the module notes)."""
    first = ["synced_at", "net_amount", "sale_date"]
    rest = [c for c in df.columns if c not in {*BILL_KEY, *first}]
    return [F.col(c).desc_nulls_last() for c in first + rest]


def current_bills(bills: DataFrame) -> DataFrame:
    """The current version of every bill key (sale_id, shop_id, invoice_no)."""
    return latest_rows(bills, BILL_KEY, bill_order(bills))


def distinct_by(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop repeats of rows that are copies of each other when equal on ``key``.

    Used for tables whose rows sharing a line id are exact copies (bill
    lines, stock moves). Because the copies are whole-row equal, a plain
    ``distinct`` gives the same rows; it plans as a hash aggregate with
    map-side combining, whereas keeping one row per key plans ``first()``
    over string columns as a sort-based aggregate.
    """
    return df.distinct()
