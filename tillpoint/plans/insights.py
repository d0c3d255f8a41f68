"""Operational insight jobs: late sync, approximate measures, the
monthly commission payout and target suggestions from a sales forecast."""

from __future__ import annotations

import datetime as _dt
import hashlib
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.names import canonical_category
from tillpoint.operators.allocation import allocate
from tillpoint.operators.current import bill_order
from tillpoint.operators.shape import conform
from tillpoint.plans.common import bills_current, kind_rows
from tillpoint.plans.reconcile import COMMISSION_RATE, matched_flag, month_bills
from tillpoint.session import work_root
from tillpoint.sources.schemas import BILL_KEY
from tillpoint.sources.tables import Tables, load_tables

LATE_AFTER = "24 hours"


def late_sync_report(spark, source, late_after: str = LATE_AFTER) -> DataFrame:
    """Per shop and sale day: bills that reached the central store more than
    ``late_after`` after the sale, and their net value.

    A bill arrives with its first synced row; its current row gives the sale
    time and amount. Both come from one window over the bill key, so the raw
    rows are shuffled once.
    """
    t = load_tables(spark, source)
    if t.bills_are_current:
        raise ValueError("late_sync_report needs the raw bill rows: a curated table has lost the first arrivals")
    raw = t.bills
    by_key = Window.partitionBy(*BILL_KEY)
    ranked = raw.withColumn("arrival", F.min("synced_at").over(by_key)).withColumn(
        "_rn", F.row_number().over(by_key.orderBy(*bill_order(raw)))
    )
    bills = ranked.where(F.col("_rn") == 1)
    late = F.col("arrival") > F.col("sale_date") + F.expr(f"INTERVAL {late_after}")
    out = bills.groupBy("shop_id", F.to_date("sale_date").alias("sale_day")).agg(
        F.count(F.lit(1)).alias("bills"),
        F.count_if(late).alias("late_bills"),
        F.coalesce(F.sum(F.when(late, F.col("net_amount"))), F.lit(0).cast("decimal(28,2)")).alias("late_net"),
    )
    return conform(out, "shop_id BIGINT, sale_day DATE, bills BIGINT, late_bills BIGINT, late_net DECIMAL(28,2)")


def approx_distinct_customers(spark, source, lg_config_k: int = 16) -> DataFrame:
    """Bills (exact) and distinct named customers (estimated) per shop and
    month, for dashboards at scale.

    The estimate is an HLL sketch (``hll_sketch_agg``): small groups keep an
    exact list of hashed names, so a shop-month with a handful of customers
    is counted without register collisions, and large groups switch to
    ``2^lg_config_k`` registers (relative error about 0.4% at 16). Sketches
    merge map-side, so a shop's month never gathers its names in one task.
    """
    t = load_tables(spark, source)
    out = bills_current(t).groupBy("shop_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("bills"),
        F.hll_sketch_estimate(F.hll_sketch_agg("cust_name", lg_config_k)).alias("customers"),
    )
    return conform(out, "shop_id BIGINT, month DATE, bills BIGINT, customers BIGINT")


def approx_bill_value_quantiles(spark, source, accuracy: int = 10000) -> DataFrame:
    """Exact bill count and approximate median and 90th percentile of bill net
    amount per shop (rank error at most ``1 / accuracy`` of the count)."""
    t = load_tables(spark, source)
    q = F.percentile_approx("net_amount", [0.5, 0.9], accuracy)
    out = (
        bills_current(t)
        .where(F.col("net_amount").isNotNull())
        .groupBy("shop_id")
        .agg(F.count(F.lit(1)).alias("bills"), q.alias("q"))
        .select("shop_id", "bills", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )
    return conform(out, "shop_id BIGINT, bills BIGINT, p50 DECIMAL(18,2), p90 DECIMAL(18,2)")


PAYOUT = (
    "month STRING, shop_id BIGINT, employee_id BIGINT, matched_bills BIGINT, matched_amount DECIMAL(28,2), "
    "commission DECIMAL(32,4)"
)


def commission_payouts(t: Tables, month: str, rate: Decimal = COMMISSION_RATE) -> DataFrame:
    """Payout rows of one month: matched bills, matched amount and commission per shop and employee."""
    bills = matched_flag(month_bills(t, month).where(F.col("employee_id").isNotNull()), t)
    matched = F.col("matched")
    out = bills.groupBy("shop_id", "employee_id").agg(
        F.count_if(matched).alias("matched_bills"),
        F.coalesce(F.sum(F.when(matched, F.col("net_amount"))), F.lit(0).cast("decimal(28,2)")).alias("matched_amount"),
    )
    out = out.withColumn("commission", F.col("matched_amount") * F.lit(Decimal(rate)))
    return conform(out.withColumn("month", F.lit(month)), PAYOUT)


def monthly_commission_run(spark, source, month: str = "2026-01", rate: Decimal = COMMISSION_RATE,
                           path: str | None = None) -> DataFrame:
    """Scheduled payout: commission on app-matched net sales per shop and
    employee for one month, written into a payout table partitioned by month.

    The write replaces that month's folder, also when no payout is left, so a
    rerun or a restart after a stop leaves exactly one copy of the month and
    other months untouched.
    The old rows go before the new ones are written: do not read the month
    while the run lasts.
    """
    t = load_tables(spark, source)
    if path is None:
        digest = hashlib.sha1((t.folder or "frames").encode()).hexdigest()[:12]
        path = f"{work_root(spark)}/tillpoint/tables/{digest}/commission_payouts"
    payouts = commission_payouts(t, month, rate)
    (
        payouts.drop("month").write.mode("overwrite").parquet(f"{path}/month={month}")
    )
    written = spark.read.schema(PAYOUT).parquet(path).where(F.col("month") == F.lit(month))
    return conform(written, PAYOUT)


FORECAST = (
    "shop_id BIGINT, category STRING, forecast_month DATE, months_used INT, avg_monthly_sales DOUBLE, "
    "trend_per_month DOUBLE, forecast_net_sales DOUBLE, current_target DECIMAL(18,2), suggested_target DECIMAL(18,2)"
)


def monthly_category_sales(t: Tables, first_month: Column, end_month: Column) -> DataFrame:
    """Allocated net sales per (shop, canonical category, month) from
    ``first_month`` until before ``end_month``, lines matched to report groups on item id and code."""
    bills = bills_current(t).select(
        "sale_id", "shop_id", "invoice_no", "net_amount", F.trunc("sale_date", "month").alias("month")
    ).where((F.col("month") >= first_month) & (F.col("month") < end_month))
    alloc = allocate(bills, t.bill_lines, ["sale_id"], bill_cols=("shop_id", "net_amount", "month"))
    codes = t.barcodes.select("product_item_id", "product_code", "field_name")
    return (
        alloc.join(codes, ["product_item_id", "product_code"])
        .groupBy(F.col("bill_shop_id").alias("shop_id"), canonical_category("field_name").alias("category"), "month")
        .agg(F.sum("allocated_net").alias("sales"))
    )


def target_suggestion_forecast(spark, source, history_months: int = 6, uplift: float = 0.05,
                               forecast_month: str | None = None) -> DataFrame:
    """Next month's net sales per branch and category, forecast from a linear
    trend over the last ``history_months`` months, and a suggested target.

    The series are the (shop, canonical category) pairs with allocated sales
    in the history window or with a category target. Months without sales
    count as 0: each series carries its few monthly values as a map (at most
    ``history_months`` entries) and expands to its month grid with
    ``sequence``. The forecast is the least-squares line evaluated one month
    ahead, floored at 0; the suggestion adds ``uplift`` and rounds up to a
    thousand. The current target is the latest (largest id) target of that
    shop and category. The forecast month defaults to the month after the
    latest sale in the bills; a run in mid-month should name the current month,
    which then is not taken as history.
    """
    t = load_tables(spark, source)
    if forecast_month is None:
        last = t.bills.select(F.max(F.trunc("sale_date", "month"))).scalar()
        target_month = F.add_months(last, 1)
    else:
        target_month = F.lit(_dt.date.fromisoformat(forecast_month + "-01"))
    first_month = F.add_months(target_month, -history_months)
    recent = monthly_category_sales(t, first_month, target_month)
    history = recent.groupBy("shop_id", "category").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "sales"))).alias("by_month")
    )
    targets = (
        kind_rows(t, "category")
        .where(F.col("shop_id").isNotNull() & F.col("category_name").isNotNull())
        .select("shop_id", canonical_category("category_name").alias("category"), "target_id", "monthly_target")
        .groupBy("shop_id", "category")
        .agg(F.max_by("monthly_target", "target_id").alias("current_target"))
    )
    series = history.join(targets, ["shop_id", "category"], "full_outer")
    months = F.sequence(first_month, F.add_months(target_month, -1), F.expr("INTERVAL 1 MONTH"))
    grid = series.select("shop_id", "category", "current_target", "by_month", F.explode(months).alias("month"))
    points = grid.select(
        "shop_id",
        "category",
        "current_target",
        F.coalesce(F.element_at("by_month", F.col("month")), F.lit(0.0)).alias("y"),
        F.months_between("month", first_month).cast("double").alias("x"),
    )
    fit = points.groupBy("shop_id", "category", "current_target").agg(
        F.count(F.lit(1)).cast("int").alias("months_used"),
        F.avg("y").alias("avg_monthly_sales"),
        F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("trend_per_month"),
        F.avg("x").alias("mean_x"),
    )
    forecast = F.greatest(
        F.lit(0.0),
        F.col("avg_monthly_sales") + F.col("trend_per_month") * (F.lit(float(history_months)) - F.col("mean_x")),
    )
    suggested = (F.ceil(F.col("forecast_net_sales") * F.lit(1.0 + uplift) / 1000.0) * 1000).cast("decimal(18,2)")
    out = (
        fit.withColumn("forecast_net_sales", forecast)
        .withColumn("forecast_month", target_month)
        .withColumn("suggested_target", suggested)
    )
    return conform(out, FORECAST)
