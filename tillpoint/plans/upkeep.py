"""Incremental upkeep: the current bill table and sales totals by time, changed only where new bills touch them.

Bills lie in parts by a hash of their key, totals in parts by month. A batch of synced rows is merged into the
parts that its keys fall into. What the touched bills counted for before is taken back from the totals, and what
they count for now is added, so neither all bills nor whole days are read again. Taking in a batch twice changes
nothing the second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators.current import current_bills
from tillpoint.operators.shape import conform
from tillpoint.plans.ingest import merge_bill_versions
from tillpoint.session import work_root
from tillpoint.sources.parts import PartedTables, Staged
from tillpoint.sources.schemas import BILL_KEY, BILLS

#: Parts of a bill table. A batch of fewer bills leaves some of them alone.
BILL_PARTS = 32
DAILY_SALES = "shop_id BIGINT, sale_day DATE, bills BIGINT, net_sales DECIMAL(28,2)"


def bill_part() -> Column:
    """The part of a bill table that a bill belongs to."""
    return F.pmod(F.xxhash64(*BILL_KEY), F.lit(BILL_PARTS)).cast("string")


def month_part(time: str) -> Column:
    """The month of a date or a time without zone, such as 2026-01."""
    return F.substring(F.col(time).cast("string"), 1, 7)


def distinct_parts(rows: DataFrame, part: Column) -> list[str]:
    """The parts that ``rows`` fall into: months, or at most ``BILL_PARTS`` values."""
    return [row["part"] for row in rows.select(part.alias("part")).distinct().collect()]


def stage_bills(store: PartedTables, table: str, batch: DataFrame) -> tuple[Staged, DataFrame, DataFrame]:
    """The bill table with ``batch`` merged in, staged, and the batch's bills as they were and as they are now."""
    batch = conform(batch, BILLS)
    parts = distinct_parts(batch, bill_part())
    before = store.read(table, BILLS, parts)
    new = {part for name, part in store.runs() if name == table}.isdisjoint(parts)
    merged = current_bills(batch) if new else merge_bill_versions(before, batch)
    staged = store.stage(table, merged.withColumn("part", bill_part()), BILLS, parts)
    keys = batch.select(*BILL_KEY).distinct()
    return staged, *[rows.join(keys, list(BILL_KEY), "left_semi") for rows in (before, staged.rows)]


def total_changes(before: DataFrame, after: DataFrame, time: Column) -> DataFrame:
    """``shop_id``, ``time``, and by how much the number of bills (``bills``) and their ``net`` amount change there."""
    net = F.coalesce("net_amount", F.lit(0))
    signed = after.select("shop_id", time.alias("time"), F.lit(1).alias("bills"), net.alias("net")).union(
        before.select("shop_id", time, F.lit(-1), -net))
    changes = signed.groupBy("shop_id", "time").agg(F.sum("bills").alias("bills"), F.sum("net").alias("net"))
    return changes.where("bills != 0 or net != 0")


def stage_totals(store: PartedTables, table: str, ddl: str, changes: DataFrame) -> Staged:
    """A table of totals (shop, time, number, amount) with ``changes`` applied, staged by month; a total without
    bills goes."""
    names = [column.split()[0] for column in ddl.split(", ")]
    changes = changes.toDF(*names)
    parts = distinct_parts(changes, month_part(names[1]))
    totals = store.read(table, ddl, parts).union(conform(changes, ddl)).groupBy(*names[:2]).agg(
        *[F.sum(name).alias(name) for name in names[2:]]).where(F.col(names[2]) > 0)
    return store.stage(table, totals.withColumn("part", month_part(names[1])), ddl, parts)


def upsert_bill_corrections(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merges a batch of new and corrected bill rows into the current bill table under ``root`` and returns that
    table: per bill key the latest version, ties as in every report. Only parts with a key of the batch are
    rewritten, and no key is deleted."""
    store = PartedTables(spark, root)
    store.commit(stage_bills(store, "bills", batch)[0])
    return store.read("bills", BILLS)


def refresh_daily_sales(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Takes newly synced and corrected bill rows into the daily sales under ``root``: bills and net sales per shop
    and day of sale.

    Returns the table with ``restated``: the row is new or has other values than before this refresh. A
    correction that moves a bill changes both days, and a day left without bills loses its row. Months without
    a restated day keep their files. The bill table and the daily sales change in one commit.
    """
    work_root(spark)
    store = PartedTables(spark, root)
    bills, before, after = stage_bills(store, "bills", batch)
    changes = total_changes(before, after, F.to_date("sale_date")).checkpoint()
    store.commit(bills, stage_totals(store, "daily_sales", DAILY_SALES, changes))
    restated = changes.select("shop_id", F.col("time").alias("sale_day"), F.lit(True).alias("restated"))
    return store.read("daily_sales", DAILY_SALES).join(restated, ["shop_id", "sale_day"], "left").select(
        "shop_id", "sale_day", "bills", "net_sales", F.coalesce("restated", F.lit(False)).alias("restated"))
