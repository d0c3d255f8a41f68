"""Reconciliation of bills with QR app orders.

A bill references an app order through the first six characters of its
``adjustment_comments`` (compared exactly). The listing pairs each bill with
every app order of that external id; the summaries count the same pairs
without materialising them: app orders are first counted per external id,
so a bill meets at most one row and its pair count is a number.

Bills whose reference is null cannot match; they are spread over the join's
partitions by a stand-in key rather than gathered in the null key's one
partition.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.names import first_chars
from tillpoint.functions.ratios import pct_of
from tillpoint.operators.filters import in_window, mentions_any, ts_literal
from tillpoint.operators.ordering import number_rows
from tillpoint.operators.shape import conform
from tillpoint.params import QR_MARKER, ReportParams, params_from
from tillpoint.plans.common import bills_current, bills_where, window_bills, with_staff
from tillpoint.plans.sales import VOID_WORDS
from tillpoint.sources.tables import Tables, load_tables

REF_LEN = 6
COMMISSION_RATE = Decimal("0.02")
MASTER_WINDOW = (_dt.date(2026, 1, 1), _dt.date(2026, 1, 30))


def with_reference(bills: DataFrame) -> DataFrame:
    """Bills with ``first_6_chars``, the app-order reference at the start of the adjustment comment."""
    return bills.withColumn("first_6_chars", first_chars("adjustment_comments", REF_LEN))


def reference_join(refs: DataFrame, orders: DataFrame, order_key: str) -> DataFrame:
    """Left join of bills (with ``first_6_chars``) to ``orders`` on the
    reference. Bills without a reference take a stand-in key made from their
    sale id, so they spread over partitions instead of meeting in the one
    partition of the null key; the join condition still requires a
    reference, so a stand-in never matches."""
    stand_in = F.concat(F.lit("\u0000"), F.col("sale_id").cast("string"))
    keyed = refs.withColumn("_ref_key", F.coalesce(F.col("first_6_chars"), stand_in))
    cond = (keyed["_ref_key"] == orders[order_key]) & keyed["first_6_chars"].isNotNull()
    return keyed.join(orders, cond, "left").drop("_ref_key")


def app_orders(t: Tables, dedupe_external: bool = False) -> DataFrame:
    """The app orders; with ``dedupe_external`` only the first arrival of each
    external id (earliest created_at, then smaller id), so a bill pairs with
    at most one order."""
    if not dedupe_external:
        return t.app_orders
    first = t.app_orders.groupBy("external_order_id").agg(
        F.min(F.struct("created_at", "id")).getField("id").alias("id")
    )
    return t.app_orders.join(first.select("id"), "id", "left_semi")


def orders_per_reference(t: Tables, dedupe_external: bool = False) -> DataFrame:
    """Number of app orders per external id (one row per id)."""
    return app_orders(t, dedupe_external).groupBy("external_order_id").agg(F.count(F.lit(1)).alias("n_orders"))


def with_order_count(bills: DataFrame, t: Tables, dedupe_external: bool = False) -> DataFrame:
    """Bills with ``n_orders``: app orders whose external id equals the
    bill's reference (0 when none or when the reference is null)."""
    counts = orders_per_reference(t, dedupe_external).withColumnRenamed("external_order_id", "_order_ref")
    out = reference_join(with_reference(bills), counts, "_order_ref").drop("_order_ref")
    return out.withColumn("n_orders", F.coalesce("n_orders", F.lit(0).cast("bigint")))


def _window_params(params, kw, default) -> ReportParams:
    kw.setdefault("start", default[0])
    kw.setdefault("end", default[1])
    kw.setdefault("shop_ids", None)
    return params_from(params, **kw)


def _window_bills(t: Tables, p: ReportParams) -> DataFrame:
    return window_bills(t, p)


RECON_MASTER = (
    "sale_id BIGINT, shop_id BIGINT, invoice_no BIGINT, sale_date TIMESTAMP_NTZ, cust_name STRING, "
    "adjustment_comments STRING, first_6_chars STRING, app_order_id BIGINT, external_order_id STRING, "
    "match_status STRING, shop_name STRING, shop_code STRING, shop_address STRING, employee_id BIGINT, "
    "employee_name STRING, employee_type_id BIGINT, net_amount DECIMAL(18,2), gross_amount DECIMAL(18,2)"
)


def recon_master_frame(t: Tables, p: ReportParams, dedupe_external: bool = False) -> DataFrame:
    """Reconciliation listing rows for tables ``t`` and parameters ``p``."""
    refs = with_reference(_window_bills(t, p))
    orders = app_orders(t, dedupe_external).select(F.col("id").alias("app_order_id"), F.col("external_order_id"))
    rows = reference_join(refs, orders, "external_order_id").withColumn(
        "match_status", F.when(F.col("app_order_id").isNotNull(), F.lit("Match")).otherwise(F.lit("Unmatch"))
    )
    outlets = t.outlets.select("shop_id", "shop_name", "shop_code", F.col("address").alias("shop_address"))
    rows = with_staff(rows.join(outlets, "shop_id", "left"), t)
    rows = rows.withColumn("employee_name", F.col("staff_name")).withColumn("employee_type_id", F.col("staff_type"))
    return conform(rows, RECON_MASTER)


def recon_master(spark, source, params: ReportParams | None = None, dedupe_external: bool = False,
                 **kw) -> DataFrame:
    """Every bill in the window with its matching app order(s), if any, and
    shop and employee details. A bill whose reference matches two app orders
    appears twice, unless ``dedupe_external`` keeps only the first arrival of
    each external id."""
    p = _window_params(params, kw, MASTER_WINDOW)
    return recon_master_frame(load_tables(spark, source), p, dedupe_external)


def recon_master_matched_first(spark, source, params: ReportParams | None = None, **kw) -> DataFrame:
    """The reconciliation listing numbered with matched rows first, then by
    bill key and app order id (numbering is distributed, not a single-task
    window)."""
    p = _window_params(params, kw, MASTER_WINDOW)
    rows = recon_master_frame(load_tables(spark, source), p)
    order = [
        F.when(F.col("match_status") == "Match", 0).otherwise(1),
        F.col("sale_id").asc(),
        F.col("shop_id").asc(),
        F.col("invoice_no").asc(),
        F.col("app_order_id").asc_nulls_last(),
    ]
    out = number_rows(rows, order, "row_no")
    return conform(
        out,
        "row_no BIGINT, sale_id BIGINT, shop_id BIGINT, invoice_no BIGINT, app_order_id BIGINT, "
        "match_status STRING, net_amount DECIMAL(18,2)",
    )


def recon_counts(spark, source, params: ReportParams | None = None, dedupe_external: bool = False,
                 **kw) -> DataFrame:
    """Three labelled counts in one pass: all bills, matched rows (a bill
    paired with two app orders counts twice, unless ``dedupe_external``) and
    unmatched bills."""
    p = _window_params(params, kw, MASTER_WINDOW)
    t = load_tables(spark, source)
    counted = with_order_count(_window_bills(t, p), t, dedupe_external)
    totals = counted.agg(
        F.count(F.lit(1)).alias("all_sales"),
        F.coalesce(F.sum("n_orders"), F.lit(0)).alias("matched"),
        F.count_if(F.col("n_orders") == 0).alias("unmatched"),
    )
    out = totals.select(
        F.expr(
            "stack(3, 'All Sales', all_sales, 'Matched (App Orders)', matched, "
            "'Unmatched (Normal Sales)', unmatched) AS (category, total_count)"
        )
    )
    return conform(out, "category STRING, total_count BIGINT")


EMPLOYEE_SUMMARY = (
    "shop_id BIGINT, branch_name STRING, branch_code STRING, employee_id BIGINT, employee_name STRING, "
    "employee_type_id BIGINT, matched_count BIGINT, matched_amount DECIMAL(28,2), unmatched_count BIGINT, "
    "unmatched_amount DECIMAL(28,2), total_count BIGINT, total_amount DECIMAL(28,2)"
)
SUMMARY_WINDOW = (_dt.date(2026, 1, 1), _dt.date(2026, 1, 2))
COMMISSION_WINDOW = (_dt.date(2026, 1, 10), _dt.date(2026, 1, 11))


def employee_summary_frame(t: Tables, p: ReportParams, dedupe_external: bool = False) -> DataFrame:
    """Matched and unmatched counts and amounts per shop and employee."""
    bills = _window_bills(t, p).where(F.col("employee_id").isNotNull())
    counted = with_order_count(bills, t, dedupe_external)
    n = F.col("n_orders")
    rows = F.greatest(n, F.lit(1))
    net = F.col("net_amount")
    zero = F.lit(0).cast("decimal(28,2)")
    per_key = counted.groupBy("shop_id", "employee_id").agg(
        F.sum(n).alias("matched_count"),
        F.coalesce(F.sum(net * n), zero).alias("matched_amount"),
        F.count_if(n == 0).alias("unmatched_count"),
        F.coalesce(F.sum(F.when(n == 0, net)), zero).alias("unmatched_amount"),
        F.sum(rows).alias("total_count"),
        F.coalesce(F.sum(net * rows), zero).alias("total_amount"),
    )
    outlets = t.outlets.select("shop_id", F.col("shop_name").alias("branch_name"), F.col("shop_code").alias("branch_code"))
    named = with_staff(per_key.join(outlets, "shop_id", "left"), t)
    keys = ["shop_id", "branch_name", "branch_code", "staff_id", "staff_name", "staff_type"]
    out = named.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("matched_count", "matched_amount", "unmatched_count", "unmatched_amount",
                                      "total_count", "total_amount")]
    )
    out = out.select(
        "shop_id", "branch_name", "branch_code",
        F.col("staff_id").alias("employee_id"), F.col("staff_name").alias("employee_name"),
        F.col("staff_type").alias("employee_type_id"),
        "matched_count", "matched_amount", "unmatched_count", "unmatched_amount", "total_count", "total_amount",
    )
    return conform(out, EMPLOYEE_SUMMARY)


def recon_employee_summary(spark, source, params: ReportParams | None = None, dedupe_external: bool = False,
                           **kw) -> DataFrame:
    """Per shop and employee: counts and net amounts of app-matched and
    unmatched rows and totals; employees unknown to staff of one shop form
    one group."""
    p = _window_params(params, kw, SUMMARY_WINDOW)
    return employee_summary_frame(load_tables(spark, source), p, dedupe_external)


def recon_commission(spark, source, params: ReportParams | None = None, rate: Decimal = COMMISSION_RATE,
                     dedupe_external: bool = False, **kw) -> DataFrame:
    """The employee reconciliation summary with a commission on matched net sales."""
    p = _window_params(params, kw, COMMISSION_WINDOW)
    out = employee_summary_frame(load_tables(spark, source), p, dedupe_external).withColumn(
        "matched_commission", F.col("matched_amount") * F.lit(Decimal(rate))
    )
    return conform(
        out,
        "shop_id BIGINT, branch_name STRING, branch_code STRING, employee_id BIGINT, employee_name STRING, "
        "employee_type_id BIGINT, matched_count BIGINT, matched_amount DECIMAL(28,2), "
        "matched_commission DECIMAL(32,4), unmatched_count BIGINT, unmatched_amount DECIMAL(28,2), "
        "total_count BIGINT, total_amount DECIMAL(28,2)",
    )


UNMATCHED_WINDOW = (_dt.date(2026, 1, 1), _dt.date(2026, 1, 31))


def _references(t: Tables) -> DataFrame:
    """The non-null references of all current bills, one row per bill."""
    return (
        with_reference(bills_current(t))
        .where(F.col("first_6_chars").isNotNull())
        .select(F.col("first_6_chars").alias("external_order_id"))
    )


def unmatched_app_orders(spark, source, start=UNMATCHED_WINDOW[0], end=UNMATCHED_WINDOW[1]) -> DataFrame:
    """App orders created in the window that no bill references."""
    t = load_tables(spark, source)
    p = ReportParams(start=start, end=end, shop_ids=None)
    orders = in_window(t.app_orders, "created_at", p)
    out = orders.join(_references(t).distinct(), "external_order_id", "left_anti")
    return conform(out, "id BIGINT, external_order_id STRING, created_at TIMESTAMP_NTZ, is_processed INT")


def external_id_duplicate_audit(spark, source) -> DataFrame:
    """External ids received more than once, with the bills that reference
    them and the rows by which a plain pairing overstates matches."""
    t = load_tables(spark, source)
    repeated = orders_per_reference(t).where(F.col("n_orders") > 1)
    refs = _references(t).groupBy("external_order_id").agg(F.count(F.lit(1)).alias("referencing_bills"))
    out = (
        repeated.join(refs, "external_order_id", "left")
        .withColumn("order_rows", F.col("n_orders"))
        .withColumn("referencing_bills", F.coalesce("referencing_bills", F.lit(0).cast("bigint")))
        .withColumn("extra_match_rows", F.col("referencing_bills") * (F.col("order_rows") - 1))
    )
    return conform(
        out, "external_order_id STRING, order_rows BIGINT, referencing_bills BIGINT, extra_match_rows BIGINT"
    )


def month_bounds(month: str) -> tuple[_dt.datetime, _dt.datetime]:
    """First instant of a 'YYYY-MM' month and of the next month."""
    first = _dt.datetime.strptime(month + "-01", "%Y-%m-%d")
    nxt = (first.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    return first, nxt


def month_bills(t: Tables, month: str) -> DataFrame:
    """Current bills with a sale date in the 'YYYY-MM' month."""
    lo, hi = month_bounds(month)
    df = bills_where(t, (F.col("sale_date") >= ts_literal(lo)) & (F.col("sale_date") < ts_literal(hi)))
    if "sale_month" in df.columns:
        df = df.where(F.col("sale_month") == F.lit(lo.date()))
    return df


def matched_flag(bills: DataFrame, t: Tables) -> DataFrame:
    """Bills with ``matched``: some app order has the bill's reference as its
    external id (each bill counts once however many orders share the id)."""
    return with_order_count(bills, t).withColumn("matched", F.col("n_orders") > 0)


def scorecard_frame(t: Tables, month: str, marker: str = QR_MARKER) -> DataFrame:
    """Monthly scorecard rows, one per outlet."""
    bills = matched_flag(month_bills(t, month), t)
    qr = F.coalesce(F.col("external_ref_type") == F.lit(marker), F.lit(False))
    zero = F.lit(0).cast("decimal(28,2)")
    per_shop = bills.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum("net_amount").alias("net_sales"),
        F.sum(F.when(qr, F.col("net_amount"))).alias("qr_sales"),
        F.count_if("matched").alias("matched_bills"),
        F.count_if(mentions_any("additional_comments", VOID_WORDS)).alias("voided_bills"),
    )
    targets = t.branch_setup.select("shop_id", F.col("monthly_target").alias("target"))
    out = (
        t.outlets.select("shop_id")
        .join(per_shop, "shop_id", "left")
        .join(targets, "shop_id", "left")
        .select(
            "shop_id",
            F.coalesce("bills", F.lit(0)).alias("bills"),
            F.coalesce("net_sales", zero).alias("net_sales"),
            F.coalesce("target", F.lit(0).cast("decimal(18,2)")).alias("monthly_target"),
            F.coalesce("qr_sales", zero).alias("qr_sales"),
            F.coalesce("matched_bills", F.lit(0)).alias("matched_bills"),
            F.coalesce("voided_bills", F.lit(0)).alias("voided_bills"),
        )
    )
    out = out.withColumn("achieved_pct", pct_of("net_sales", "monthly_target")).withColumn(
        "qr_pct", pct_of("qr_sales", "net_sales")
    )
    return conform(
        out,
        "shop_id BIGINT, bills BIGINT, net_sales DECIMAL(28,2), monthly_target DECIMAL(18,2), achieved_pct DOUBLE, "
        "qr_sales DECIMAL(28,2), qr_pct DOUBLE, matched_bills BIGINT, voided_bills BIGINT",
    )


def branch_scorecard(spark, source, month: str = "2026-01", marker: str = QR_MARKER) -> DataFrame:
    """Monthly per-outlet scorecard: net sales, target achievement, QR share,
    app-matched bills and voided bills, from one aggregation per shop."""
    return scorecard_frame(load_tables(spark, source), month, marker)
