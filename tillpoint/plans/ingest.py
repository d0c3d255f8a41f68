"""Loading raw source files into curated tables.

Each job reads with the declared schema, quarantines rows that cannot be
keyed, removes repeats and superseded versions, and writes the table as a new
snapshot version (partitioned for pruning by the reports that read it).
A rerun or a restart after a stop writes a fresh version from the same files;
an interrupted write never becomes visible, so no row is lost or doubled.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.json_text import is_json_object
from tillpoint.operators.current import current_bills, distinct_by
from tillpoint.operators.shape import conform
from tillpoint.plans.maintenance import snapshot_for
from tillpoint.sources.schemas import BILL_LINES, BILLS, STOCK_MOVES
from tillpoint.sources.tables import Tables, load_tables

BILL_TABLE = BILLS + ", sale_month DATE"
REQUIRED_BILL_FIELDS = ("sale_id", "shop_id", "invoice_no", "sale_date")


def bill_rejection(df: DataFrame) -> DataFrame:
    """Bills with ``reason``: 'missing <field>' for the first null of the key
    fields and sale_date, else null."""
    reason = F.lit(None).cast("string")
    for f in reversed(REQUIRED_BILL_FIELDS):
        reason = F.when(F.col(f).isNull(), F.lit(f"missing {f}")).otherwise(reason)
    return df.withColumn("reason", reason)


def curate_bills(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current bills with sale_month, quarantined rows with reason)."""
    checked = bill_rejection(raw)
    good = current_bills(checked.where(F.col("reason").isNull()).drop("reason"))
    good = good.withColumn("sale_month", F.trunc("sale_date", "month"))
    return good, checked.where(F.col("reason").isNotNull())


def _write(spark, t: Tables, name: str, df: DataFrame, partition_by=()) -> DataFrame:
    snap = snapshot_for(spark, t, name)
    snap.partition_by = list(partition_by)
    if partition_by:  # one file per partition value, or several for a large one
        df = df.hint("rebalance", *partition_by)
    return snap.read(snap.commit(df))


def ingest_bills(spark, source) -> DataFrame:
    """Curated bill table: one current row per bill key, partitioned by sale month."""
    t = load_tables(spark, source)
    good, bad = curate_bills(t.bills)
    _write(spark, t, "bills_quarantine", bad)
    return conform(_write(spark, t, "bills", conform(good, BILL_TABLE), ["sale_month"]), BILL_TABLE)


LINE_TABLE = BILL_LINES + ", line_value DECIMAL(37,4)"


def flag_lines(lines: DataFrame, bills: DataFrame) -> DataFrame:
    """Lines with repeats removed, ``line_value`` added and ``has_bill``: the
    line's (sale_id, shop_id) belongs to some bill. One join for both the
    kept lines and the orphans."""
    distinct = distinct_by(lines, ["sale_line_item_id"])
    keys = (
        bills.select("sale_id", "shop_id")
        .where(F.col("sale_id").isNotNull() & F.col("shop_id").isNotNull())
        .distinct()
        .withColumn("has_bill", F.lit(True))
    )
    flagged = distinct.join(keys, ["sale_id", "shop_id"], "left")
    return flagged.withColumn("has_bill", F.coalesce("has_bill", F.lit(False))).withColumn(
        "line_value", F.col("qty") * F.col("unit_price")
    )


def ingest_bill_lines(spark, source) -> DataFrame:
    """Curated line table: repeats removed, orphan lines quarantined, line
    value added, partitioned by shop.

    The flagged lines are persisted (memory and disk) for the two writes, so
    the largest table is read, de-duplicated and joined once; a lost block is
    rebuilt from its lineage.
    """
    t = load_tables(spark, source)
    flagged = flag_lines(t.bill_lines, t.bills).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept = flagged.where(F.col("has_bill")).drop("has_bill")
        orphans = flagged.where(~F.col("has_bill")).drop("has_bill", "line_value").withColumn(
            "reason", F.lit("no bill")
        )
        _write(spark, t, "bill_lines_quarantine", orphans)
        written = _write(spark, t, "bill_lines", conform(kept, LINE_TABLE), ["shop_id"])
    finally:
        flagged.unpersist()
    return conform(written, LINE_TABLE)


APP_ORDER_TABLE = (
    "id BIGINT, external_order_id STRING, payload STRING, created_at TIMESTAMP_NTZ, is_processed INT, "
    "payload_ok BOOLEAN, first_of_ref BOOLEAN"
)


def flag_app_orders(orders: DataFrame) -> DataFrame:
    """App orders with ``payload_ok`` and ``first_of_ref`` (the earliest
    arrival of each external id, ties to the smaller id).

    The first arrival per id comes from a grouped minimum (partial
    aggregation, safe when one id is very frequent) joined back on the unique
    order id, rather than from a window over each external id.
    """
    first = orders.groupBy("external_order_id").agg(
        F.min(F.struct("created_at", "id")).getField("id").alias("first_id")
    )
    flagged = orders.join(first.select(F.col("first_id").alias("id"), F.lit(True).alias("first_of_ref")), "id", "left")
    return flagged.withColumn("first_of_ref", F.coalesce("first_of_ref", F.lit(False))).withColumn(
        "payload_ok", is_json_object("payload")
    )


def ingest_app_orders(spark, source) -> DataFrame:
    """Order table with payload kept as text, unreadable payloads and repeated
    external ids flagged, partitioned by creation month."""
    t = load_tables(spark, source)
    flagged = conform(flag_app_orders(t.app_orders), APP_ORDER_TABLE)
    written = _write(spark, t, "app_orders", flagged.withColumn("created_month", F.trunc("created_at", "month")),
                     ["created_month"])
    return conform(written, APP_ORDER_TABLE)


MOVE_TABLE = STOCK_MOVES + ", str_month DATE"


def ingest_stock_moves(spark, source) -> DataFrame:
    """Transfer table: repeats removed, partitioned by transfer month."""
    t = load_tables(spark, source)
    moves = distinct_by(t.stock_moves, ["str_item_id"]).withColumn("str_month", F.trunc("str_date", "month"))
    return conform(_write(spark, t, "stock_moves", conform(moves, MOVE_TABLE), ["str_month"]), MOVE_TABLE)


def curated_tables(spark, source) -> Tables:
    """The source tables with ``bills`` replaced by the latest curated bill
    table written by :func:`ingest_bills` for the same source. Reports on it
    skip the current-version selection, read only the columns they use and
    prune ``sale_month`` partitions by their window."""
    t = load_tables(spark, source)
    bills = snapshot_for(spark, t, "bills").read()
    curated = t.with_frames(bills=bills)
    curated.bills_are_current = True
    return curated


def merge_bill_versions(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of bill rows into a current-bill table: keys the batch
    does not touch pass through untouched; for touched keys the latest
    version among the old row and the batch rows wins (no key is deleted).

    Only the touched keys are re-ranked, so the large unchanged part of the
    table is streamed through without a sort.
    """
    key = ["sale_id", "shop_id", "invoice_no"]
    touched = batch.select(*key).distinct()
    untouched = existing.join(touched, key, "left_anti")
    contested = existing.join(touched, key, "left_semi").unionByName(batch)
    return untouched.unionByName(current_bills(contested))


__all__ = [
    "ingest_bills",
    "ingest_bill_lines",
    "ingest_app_orders",
    "ingest_stock_moves",
    "curate_bills",
    "flag_app_orders",
    "merge_bill_versions",
    "curated_tables",
]
