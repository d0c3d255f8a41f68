"""QR-app channel reports: QR sales per employee, QR versus normal split,
headline totals and the QR share of each branch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.ratios import pct_of
from tillpoint.operators.shape import conform
from tillpoint.params import QR_MARKER, ReportParams, params_from
from tillpoint.plans.common import order_taker_columns, outlet_names, report_bills, with_staff
from tillpoint.sources.tables import Tables, load_tables


def is_qr(marker: str = QR_MARKER):
    """A bill is a QR-app sale when its reference type equals the marker
    exactly; null and variant spellings are normal sales."""
    return F.coalesce(F.col("external_ref_type") == F.lit(marker), F.lit(False))


QR_BY_EMPLOYEE = (
    "shop_id BIGINT, shop_name STRING, employee_id BIGINT, employee_name STRING, total_sale DECIMAL(28,2), "
    "external_ref_id STRING, external_ref_type STRING"
)


def qr_sales_by_employee(spark, source, params: ReportParams | None = None, marker: str = QR_MARKER,
                         **kw) -> DataFrame:
    """QR-app net sales per shop, employee and external reference."""
    p = params_from(params, **kw)
    t = load_tables(spark, source)
    keys = ["shop_id", "employee_id", "external_ref_id", "external_ref_type"]
    pre = report_bills(t, p).where(is_qr(marker)).groupBy(*keys).agg(F.sum("net_amount").alias("part"))
    named = order_taker_columns(with_staff(pre, t)).join(outlet_names(t), "shop_id", "left")
    out = named.groupBy("shop_id", "shop_name", "employee_id", "employee_name", "external_ref_id",
                        "external_ref_type").agg(F.sum("part").alias("total_sale"))
    return conform(out, QR_BY_EMPLOYEE)


CHANNEL_SPLIT = (
    "employee_id BIGINT, employee_name STRING, total_transactions BIGINT, total_sales DECIMAL(28,2), "
    "qr_sales DECIMAL(28,2), normal_sales DECIMAL(28,2), qr_transactions BIGINT, normal_transactions BIGINT, "
    "qr_percentage DOUBLE"
)


def channel_split_frame(t: Tables, p: ReportParams, marker: str = QR_MARKER) -> DataFrame:
    """QR versus normal split per employee for tables ``t`` and parameters ``p``."""
    bills = report_bills(t, p, mode=False).withColumn("is_qr", is_qr(marker))
    named = order_taker_columns(with_staff(bills, t))
    zero = F.lit(0).cast("decimal(18,2)")
    out = named.groupBy("employee_id", "employee_name").agg(
        F.count_distinct("sale_id").alias("total_transactions"),
        F.coalesce(F.sum("net_amount"), zero).alias("total_sales"),
        F.coalesce(F.sum(F.when(F.col("is_qr"), F.col("net_amount"))), zero).alias("qr_sales"),
        F.coalesce(F.sum(F.when(~F.col("is_qr"), F.col("net_amount"))), zero).alias("normal_sales"),
        F.count_if(F.col("is_qr")).alias("qr_transactions"),
        F.count_if(~F.col("is_qr")).alias("normal_transactions"),
    )
    out = out.withColumn("qr_percentage", pct_of("qr_sales", "total_sales"))
    return conform(out, CHANNEL_SPLIT)


def employee_channel_split(spark, source, params: ReportParams | None = None, marker: str = QR_MARKER,
                           **kw) -> DataFrame:
    """Per employee: bills and net sales split into QR-app and normal sales.

    No exclusion list applies in either mode: the split covers every bill.
    """
    p = params_from(params, **kw)
    return channel_split_frame(load_tables(spark, source), p, marker)


def employee_channel_kpis(spark, source, params: ReportParams | None = None, marker: str = QR_MARKER,
                          **kw) -> DataFrame:
    """Headline totals of the split: each employee's amounts truncated to
    whole units, then summed; the unassigned row (id 0) is left out."""
    p = params_from(params, **kw)
    rows = channel_split_frame(load_tables(spark, source), p, marker).where(F.col("employee_id") != 0)

    def total(c: str):
        return F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0).cast("bigint"))

    out = rows.agg(
        total("total_sales").alias("total_sales"),
        total("qr_sales").alias("total_qr_sales"),
        total("normal_sales").alias("total_normal_sales"),
    )
    return conform(out, "total_sales BIGINT, total_qr_sales BIGINT, total_normal_sales BIGINT")


def qr_share_by_branch(spark, source, params: ReportParams | None = None, marker: str = QR_MARKER,
                       **kw) -> DataFrame:
    """Per branch of the branch summary: net sales, QR-app net sales and the
    QR share, from one aggregation over the window's bills."""
    p = params_from(params, **kw)
    t = load_tables(spark, source)
    qr = is_qr(marker)
    per_shop = report_bills(t, p).groupBy("shop_id").agg(
        F.sum("net_amount").alias("total_net"),
        F.when(F.count_if(qr) > 0, F.sum(F.when(qr, F.col("net_amount")))).otherwise(F.lit(0)).alias("qr_total"),
    )
    outlets = outlet_names(t)
    if p.shop_ids is not None:
        outlets = outlets.where(F.col("shop_id").isin(list(p.shop_ids)))
    how = "inner" if p.filtered else "left"
    out = outlets.join(per_shop, "shop_id", how).select(
        "shop_id",
        F.coalesce("total_net", F.lit(0)).alias("branch_total"),
        F.coalesce("qr_total", F.lit(0)).alias("qr_total"),
    )
    out = out.withColumn("qr_pct", pct_of("qr_total", "branch_total", otherwise=None))
    return conform(out, "shop_id BIGINT, branch_total DECIMAL(28,2), qr_total DECIMAL(28,2), qr_pct DOUBLE")

