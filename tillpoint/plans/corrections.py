"""What late and corrected bills change: the audit trail of every bill, and commission already paid."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.names import first_chars
from tillpoint.operators.current import bill_order
from tillpoint.operators.shape import conform
from tillpoint.plans.reconcile import COMMISSION_RATE, REF_LEN
from tillpoint.sources.schemas import BILL_KEY
from tillpoint.sources.tables import load_tables

CHANGE_LOG = (
    "sale_id BIGINT, shop_id BIGINT, invoice_no BIGINT, version INT, synced_at TIMESTAMP_NTZ, changed_columns STRING, "
    "net_change DECIMAL(19,2)"
)


def bill_change_log(spark, source) -> DataFrame:
    """One row per version of a bill after its first: the columns that it changed, in table order, and by how much
    it changed the net amount.

    Versions follow each other as the current bill is chosen, so the last version is the current bill. Rows that
    were only sent again are no versions.
    """
    bills = load_tables(spark, source).bills.distinct()
    later_last = [F.col(c).asc_nulls_first() for c in ("synced_at", "net_amount", *bills.columns) if c not in BILL_KEY]
    versions = Window.partitionBy(*BILL_KEY).orderBy(*later_last)
    compared = [c for c in bills.columns if c not in (*BILL_KEY, "synced_at")]
    log = bills.select(*BILL_KEY, "synced_at", F.struct(*compared).alias("now"), F.row_number().over(versions).alias("version"),
                       F.lag(F.struct(*compared)).over(versions).alias("before")).where("version > 1")
    changed = F.concat_ws(",", *[F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), c) for c in compared])
    net = lambda side: F.coalesce(f"{side}.net_amount", F.lit(0))
    return conform(log.withColumn("changed_columns", changed).withColumn("net_change", net("now") - net("before")), CHANGE_LOG)


ADJUSTMENTS = (
    "month DATE, shop_id BIGINT, employee_id BIGINT, paid DECIMAL(32,4), due DECIMAL(32,4), adjustment DECIMAL(33,4)"
)


def commission_adjustments(spark, source, rate: Decimal = COMMISSION_RATE) -> DataFrame:
    """What bills that arrived or changed after a month's end add to, or take from, each employee's commission for
    that month.

    Paid was the commission on the bills as they were known when the month ended, due is that on the bills as they
    are now. A version of a bill counted for its own month if it was the latest one synced by that month's end, so a
    correction that moves a bill to another month or employee changes both.
    """
    t = load_tables(spark, source)
    month = F.to_date(F.trunc("sale_date", "month"))
    known = t.app_orders.select(F.col("external_order_id").alias("ref")).distinct()
    rows = t.bills.distinct().withColumn("now", F.row_number().over(Window.partitionBy(*BILL_KEY).orderBy(*bill_order(t.bills))) == 1)
    # the version that was current at a month's end is the latest before that end
    following = F.lag("synced_at").over(Window.partitionBy(*BILL_KEY).orderBy(*bill_order(t.bills)))
    end = F.add_months(month, 1).cast("timestamp_ntz")
    rows = rows.withColumn("then", (F.col("synced_at") < end) & F.coalesce(following >= end, F.lit(True)))
    rows = rows.where("(now or then) and employee_id is not null").select(
        month.alias("month"), "shop_id", "employee_id", first_chars("adjustment_comments", REF_LEN).alias("ref"), "net_amount", "now", "then")
    part = lambda flag: (F.sum(F.when(F.col(flag), F.coalesce("net_amount", F.lit(0))).otherwise(0)) * F.lit(Decimal(rate))).cast("decimal(32,4)")
    out = rows.where("ref is not null").join(known, "ref", "left_semi").groupBy("month", "shop_id", "employee_id").agg(
        part("then").alias("paid"), part("now").alias("due"))
    return conform(out.withColumn("adjustment", F.col("due") - F.col("paid")).where("adjustment != 0"), ADJUSTMENTS)
