"""Sales reports over current bills: branch, shop, employee, customer, channel,
calendar. Each aggregates with partial (map-side) aggregation before its single
shuffle; dimension joins happen on the aggregated rows where the report allows
it, so the fact table is never joined row by row to a dimension of unknown size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.ratios import share_pct
from tillpoint.operators.filters import mentions_any
from tillpoint.operators.shape import conform
from tillpoint.params import CHANNEL_LABELS, ReportParams, params_from
from tillpoint.plans.common import (
    outlet_names,
    order_taker_columns,
    report_bills,
    with_staff,
)
from tillpoint.sources.tables import load_tables

BRANCH_SUMMARY = "shop_id BIGINT, shop_name STRING, total_sales BIGINT, total_net DECIMAL(28,2)"


def branch_summary(spark, source, params: ReportParams | None = None, keep_empty: bool = False,
                   **kw) -> DataFrame:
    """Per selected branch: distinct bills and net sales in the window.

    Unfiltered mode lists every selected outlet (zeros when it sold nothing);
    Filtered mode drops blocked bills, and an outlet left without bills has no
    row (the exclusion acts like a WHERE on the joined bills) unless
    ``keep_empty`` is set, which lists it with zeros as Unfiltered mode does.
    """
    p = params_from(params, **kw)
    t = load_tables(spark, source)
    per_shop = (
        report_bills(t, p)
        .groupBy("shop_id")
        .agg(F.count_distinct("sale_id").alias("total_sales"), F.sum("net_amount").alias("total_net"))
    )
    outlets = outlet_names(t)
    if p.shop_ids is not None:
        outlets = outlets.where(F.col("shop_id").isin(list(p.shop_ids)))
    how = "inner" if p.filtered and not keep_empty else "left"
    out = outlets.join(per_shop, "shop_id", how).select(
        "shop_id",
        "shop_name",
        F.coalesce("total_sales", F.lit(0)).alias("total_sales"),
        F.coalesce("total_net", F.lit(0)).alias("total_net"),
    )
    return conform(out, BRANCH_SUMMARY)


def shop_totals(spark, source, params: ReportParams | None = None, **kw) -> DataFrame:
    """Net sales per selected shop that has a bill left after the filters."""
    p = params_from(params, **kw)
    t = load_tables(spark, source)
    out = report_bills(t, p).groupBy("shop_id").agg(F.sum("net_amount").alias("total_sales"))
    return conform(out, "shop_id BIGINT, total_sales DECIMAL(28,2)")


def _pre_aggregated_by_employee(bills: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Sum bills per (shop, raw employee id, extra) before any dimension join."""
    keys = ["shop_id", "employee_id", *extra]
    return bills.groupBy(*keys).agg(F.sum("net_amount").alias("total_sale"))


ORDER_TAKER = "shop_id BIGINT, shop_name STRING, employee_id BIGINT, employee_name STRING, total_sale DECIMAL(28,2)"


def order_taker_frame(t, p: ReportParams) -> DataFrame:
    """Order-taker sales rows (shop, employee) for reuse by target reports."""
    pre = _pre_aggregated_by_employee(report_bills(t, p))
    named = order_taker_columns(with_staff(pre.withColumnRenamed("total_sale", "part"), t))
    named = named.join(outlet_names(t), "shop_id", "left")
    out = named.groupBy("shop_id", "shop_name", "employee_id", "employee_name").agg(
        F.sum("part").alias("total_sale")
    )
    return conform(out, ORDER_TAKER)


def order_taker_sales(spark, source, params: ReportParams | None = None, **kw) -> DataFrame:
    """Net sales per shop and order taker; bills whose employee is missing or
    unknown to staff form the 'Online/Unassigned' group with id 0."""
    p = params_from(params, **kw)
    return order_taker_frame(load_tables(spark, source), p)


def order_type_mix(spark, source, params: ReportParams | None = None,
                   channels: Sequence[str] = CHANNEL_LABELS, **kw) -> DataFrame:
    """Bills and net sales by order channel, with each channel's share.

    The channel is the customer name when it is exactly one of ``channels``,
    else 'Others'. Shares are computed over the handful of aggregated rows.
    """
    p = params_from(params, **kw)
    t = load_tables(spark, source)
    channel = F.when(F.col("cust_name").isin(list(channels)), F.col("cust_name")).otherwise(F.lit("Others"))
    agg = (
        report_bills(t, p)
        .withColumn("order_type", channel)
        .groupBy("order_type")
        .agg(F.count_distinct("sale_id").alias("total_orders"), F.sum("net_amount").alias("total_sales"))
    )
    out = agg.withColumn("orders_pct", share_pct("total_orders")).withColumn(
        "sales_pct", share_pct(F.coalesce(F.col("total_sales"), F.lit(0)))
    )
    return conform(
        out,
        "order_type STRING, total_orders BIGINT, total_sales DECIMAL(28,2), orders_pct DOUBLE, sales_pct DOUBLE",
    )


def daily_sales(spark, source, params: ReportParams | None = None, **kw) -> DataFrame:
    """Net sales per calendar day over all shops, no exclusions."""
    p = params_from(params, **kw)
    t = load_tables(spark, source)
    out = (
        report_bills(t, p, shops=False, mode=False)
        .groupBy(F.to_date("sale_date").alias("sale_date"))
        .agg(F.sum("net_amount").alias("total_sales"))
    )
    return conform(out, "sale_date DATE, total_sales DECIMAL(28,2)")


MONTHLY_TREND_WINDOW = ("2025-07-01", "2026-06-30")


def monthly_trend(spark, source, params: ReportParams | None = None, **kw) -> DataFrame:
    """Net sales per calendar year and month over all shops, no exclusions."""
    kw.setdefault("start", MONTHLY_TREND_WINDOW[0])
    kw.setdefault("end", MONTHLY_TREND_WINDOW[1])
    p = params_from(params, **kw)
    t = load_tables(spark, source)
    out = (
        report_bills(t, p, shops=False, mode=False)
        .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(F.sum("net_amount").alias("monthly_sales"))
    )
    return conform(out, "year INT, month INT, monthly_sales DECIMAL(28,2)")


def sales_by_employee(spark, source, params: ReportParams | None = None, **kw) -> DataFrame:
    """Net sales and bill count per employee name (exact text). Bills without
    a known named employee form one null group."""
    p = params_from(params, **kw)
    t = load_tables(spark, source)
    pre = (
        report_bills(t, p, shops=False, mode=False)
        .groupBy("employee_id")
        .agg(F.sum("net_amount").alias("part"), F.count("sale_id").alias("n"))
    )
    out = (
        with_staff(pre, t)
        .groupBy(F.col("staff_name").alias("employee_name"))
        .agg(F.sum("part").alias("total_sales"), F.sum("n").alias("total_orders"))
    )
    return conform(out, "employee_name STRING, total_sales DECIMAL(28,2), total_orders BIGINT")


def sales_by_shop(spark, source, params: ReportParams | None = None, **kw) -> DataFrame:
    """Net sales per outlet name; outlets sharing a name merge, bills of shops
    that are not outlets form one null row."""
    p = params_from(params, **kw)
    t = load_tables(spark, source)
    pre = report_bills(t, p, shops=False, mode=False).groupBy("shop_id").agg(F.sum("net_amount").alias("part"))
    out = (
        pre.join(outlet_names(t), "shop_id", "left")
        .groupBy("shop_name")
        .agg(F.sum("part").alias("total_sales"))
    )
    return conform(out, "shop_name STRING, total_sales DECIMAL(28,2)")


def sales_by_customer(spark, source, params: ReportParams | None = None, **kw) -> DataFrame:
    """Net sales and bill count per customer name (exact text), named bills only."""
    p = params_from(params, **kw)
    t = load_tables(spark, source)
    out = (
        report_bills(t, p, shops=False, mode=False)
        .where(F.col("cust_name").isNotNull())
        .groupBy("cust_name")
        .agg(F.sum("net_amount").alias("total_sales"), F.count(F.lit(1)).alias("total_orders"))
    )
    return conform(out, "cust_name STRING, total_sales DECIMAL(28,2), total_orders BIGINT")


# Words in a bill comment that mark it as cancelled or voided.
VOID_WORDS = ("cancel", "void")

VOIDED = (
    "sale_id BIGINT, shop_id BIGINT, invoice_no BIGINT, sale_date TIMESTAMP_NTZ, cust_name STRING, "
    "net_amount DECIMAL(18,2), additional_comments STRING"
)


def voided_sales(spark, source, params: ReportParams | None = None, words: Sequence[str] = VOID_WORDS,
                 **kw) -> DataFrame:
    """Bills in the window whose comment mentions a cancellation or a void."""
    p = params_from(params, **kw)
    t = load_tables(spark, source)
    out = report_bills(t, p, shops=False, mode=False).where(mentions_any("additional_comments", words))
    return conform(out, VOIDED)


SHIFT_PROFILE = "shop_id BIGINT, weekday INT, hour INT, bills BIGINT, net_sales DECIMAL(28,2), avg_bill DOUBLE"


def shift_sales_profile(spark, source, params: ReportParams | None = None, **kw) -> DataFrame:
    """Bills and net sales per shop by weekday (1 Monday to 7 Sunday) and hour
    of the sale, over all shops and no exclusions, for staffing the busy
    hours; ``avg_bill`` is net sales per bill (null when no amounts)."""
    kw.setdefault("shop_ids", None)
    p = params_from(params, **kw)
    t = load_tables(spark, source)
    bills = report_bills(t, p, mode=False)
    out = bills.groupBy(
        "shop_id",
        (F.weekday("sale_date") + 1).alias("weekday"),
        F.hour("sale_date").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("bills"), F.sum("net_amount").alias("net_sales"))
    out = out.withColumn("avg_bill", F.col("net_sales").cast("double") / F.col("bills").cast("double"))
    return conform(out, SHIFT_PROFILE)
