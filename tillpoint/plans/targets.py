"""Target reports: branch, category, order-taker and customer-product targets
against sales, QR commission for a roster, the nested employee report and the
admin overview leaderboards.

Targets live in small configuration tables; sales are aggregated first and the
configuration rows are joined to the aggregates, so no fact row meets a
configuration row.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.names import canonical_category, normalise_key
from tillpoint.functions.ratios import pct_of
from tillpoint.operators.shape import conform, top_n
from tillpoint.params import OVERVIEW_WINDOW, ReportParams, params_from
from tillpoint.plans.common import kind_rows, report_bills
from tillpoint.plans.products import allocation_frame, customer_product_frame
from tillpoint.plans.sales import branch_summary, order_taker_frame
from tillpoint.sources.tables import Tables, load_tables


def _zero(precision: int = 18, scale: int = 2):
    return F.lit(0).cast(f"decimal({precision},{scale})")


def branch_target_progress(spark, source, params: ReportParams | None = None, **kw) -> DataFrame:
    """Branch summary with each branch's monthly target, remaining target and
    achievement percent (a zero or missing target never counts as achieved)."""
    p = params_from(params, **kw)
    t = load_tables(spark, source)
    summary = branch_summary(spark, t, p)
    targets = t.branch_setup.select("shop_id", F.col("monthly_target").alias("target"))
    out = (
        summary.join(targets, "shop_id", "left")
        .withColumn("monthly_target", F.coalesce("target", _zero()))
        .withColumn("remaining_target", F.col("monthly_target") - F.col("total_net"))
        .withColumn("achieved_pct", pct_of("total_net", "monthly_target"))
    )
    return conform(
        out,
        "shop_id BIGINT, shop_name STRING, total_net DECIMAL(28,2), monthly_target DECIMAL(18,2), "
        "remaining_target DECIMAL(29,2), achieved_pct DOUBLE",
    )


def _single_shop(p: ReportParams, shop_id: int) -> ReportParams:
    """Restrict the branch list to one shop (no shop when it is not selected),
    so the window's bills are cut down before any aggregation."""
    if p.shop_ids is None or shop_id in p.shop_ids:
        return p.with_(shop_ids=(shop_id,))
    return p.with_(shop_ids=())


# Target categories of the category report, as suffixes of "SALES - ".
TARGET_CATEGORIES = (
    "GRILL", "NOODLES", "BURGERS", "CURRIES", "BREADS", "DRINKS",
    "DESSERTS", "ROLL", "SIDE ORDER", "BREAKFAST", "SOUPS",
)
# Categories whose target is a quantity rather than a sales amount.
QUANTITY_CATEGORIES = ("DRINKS", "SIDE ORDER")
# Report groups never counted towards a category target.
HIDDEN_GROUPS = ("Sales - Staff Meals", "Combo Deals", "Add Ons")
CATEGORY_PREFIX = "SALES - "
BONUS_RATE = Decimal("0.5")


def category_target_bonus(spark, source, shop_id: int = 2, params: ReportParams | None = None,
                          categories: Sequence[str] = TARGET_CATEGORIES,
                          quantity_categories: Sequence[str] = QUANTITY_CATEGORIES,
                          hidden_groups: Sequence[str] = HIDDEN_GROUPS, **kw) -> DataFrame:
    """For one branch: each category target against the allocated sales (or
    quantity) of the report groups with the same canonical name, with
    remaining, achievement and a 50% bonus once the target is reached."""
    p = params_from(params, **kw)
    t = load_tables(spark, source)
    names = [CATEGORY_PREFIX + c for c in categories]
    qty_names = [CATEGORY_PREFIX + c for c in quantity_categories]
    targets = (
        kind_rows(t, "category")
        .where((F.col("shop_id") == F.lit(shop_id)) & F.col("category_name").isin(names))
        .select(
            "target_id",
            "category_name",
            F.coalesce("monthly_target", _zero()).alias("target"),
            F.when(F.col("category_name").isin(qty_names), F.lit("Quantity")).otherwise(F.lit("Sale")).alias("type"),
        )
        .withColumn("canon", canonical_category("category_name"))
    )
    sales = (
        allocation_frame(t, _single_shop(p, shop_id))
        .where(~F.col("field_name").isin(list(hidden_groups)))
        .select("field_name", "total_qty", "allocated_net")
        .withColumn("canon", canonical_category("field_name"))
    )
    joined = targets.join(sales, "canon", "left")
    current = F.when(
        F.col("type") == "Sale", F.col("allocated_net").cast("double")
    ).otherwise(F.col("total_qty").cast("double"))
    out = (
        joined.withColumn("product", F.coalesce("field_name", "category_name"))
        .withColumn("current", F.coalesce(current, F.lit(0.0)))
        .withColumn("remaining", F.col("target").cast("double") - F.col("current"))
        .withColumn("achievement_pct", pct_of("current", "target"))
        .withColumn(
            "bonus",
            F.when(F.col("achievement_pct") >= 100, F.col("current") * F.lit(float(BONUS_RATE))).otherwise(F.lit(0.0)),
        )
    )
    return conform(
        out,
        "target_id BIGINT, product STRING, target DECIMAL(18,2), type STRING, current DOUBLE, remaining DOUBLE, "
        "achievement_pct DOUBLE, bonus DOUBLE",
    )


def order_taker_targets(spark, source, shop_id: int = 2, hide_zero_sales: bool = False,
                        hide_zero_target: bool = False, params: ReportParams | None = None, **kw) -> DataFrame:
    """For one branch: each order taker's window sales against their monthly
    target, with remaining and achievement percent."""
    p = params_from(params, **kw)
    t = load_tables(spark, source)
    sales = order_taker_frame(t, _single_shop(p, shop_id))
    targets = kind_rows(t, "employee").select(
        "shop_id", "employee_id", "target_id", F.col("monthly_target").alias("monthly")
    )
    out = (
        sales.join(targets, ["shop_id", "employee_id"], "left")
        .withColumn("target", F.coalesce("monthly", _zero()))
        .withColumn("remaining", F.col("target") - F.col("total_sale"))
        .withColumn("achievement_pct", pct_of("total_sale", "target"))
    )
    if hide_zero_sales:
        out = out.where(~F.coalesce(F.col("total_sale") <= 0, F.lit(False)))
    if hide_zero_target:
        out = out.where(~(F.col("target") <= 0))
    return conform(
        out,
        "employee_id BIGINT, employee_name STRING, target_id BIGINT, target DECIMAL(18,2), "
        "total_sale DECIMAL(28,2), remaining DECIMAL(29,2), achievement_pct DOUBLE",
    )


# Suffix the configuration sheet appends to customer names of quantity targets.
QTY_SUFFIX = " Qty"


def customer_product_target_progress(spark, source, params: ReportParams | None = None,
                                     products: Sequence[str] | None = None, **kw) -> DataFrame:
    """Quantity targets per wholesale customer and fresh product against the
    quantities sold, names matched after normalisation (suffix removed,
    upper-cased, trimmed)."""
    p = params_from(params, **kw)
    t = load_tables(spark, source)
    targets = kind_rows(t, "customer_product").select(
        "target_id",
        "customer_name",
        "product_name",
        F.coalesce("monthly_target", _zero()).alias("target_qty"),
        normalise_key("customer_name", drop=QTY_SUFFIX).alias("ck"),
        normalise_key("product_name").alias("pk"),
    )
    sales = customer_product_frame(t, p, products).select(
        "cust_name",
        "item_name",
        "total_qty",
        "total_sale_amount",
        normalise_key("cust_name").alias("ck"),
        normalise_key("item_name").alias("pk"),
    )
    out = (
        targets.join(sales, ["ck", "pk"], "left")
        .withColumn("sold_qty", F.coalesce("total_qty", _zero(28)))
        .withColumn("sold_amount", F.coalesce("total_sale_amount", _zero(28)))
        .withColumn("remaining_qty", F.col("target_qty") - F.col("sold_qty"))
        .withColumn("achievement_pct", pct_of("sold_qty", "target_qty"))
    )
    return conform(
        out,
        "target_id BIGINT, customer_name STRING, product_name STRING, cust_name STRING, item_name STRING, "
        "target_qty DECIMAL(18,2), sold_qty DECIMAL(28,2), sold_amount DECIMAL(28,2), remaining_qty DECIMAL(29,2), "
        "achievement_pct DOUBLE",
    )


COMMISSION_RATE = Decimal("0.02")


def roster_qr_commission(spark, source, shop_id: int = 2, rate: Decimal = COMMISSION_RATE,
                         params: ReportParams | None = None, **kw) -> DataFrame:
    """QR commission for one branch's roster.

    Sales rows (order-taker sales of any selected shop) qualify when their
    employee id or name is on the roster; each roster row then takes the
    qualifying rows whose id and name both equal its own, so a roster name
    that differs from the staff name earns nothing. With no qualifying row at
    all the report is empty.
    """
    p = params_from(params, **kw)
    t = load_tables(spark, source)
    roster = kind_rows(t, "qr_roster").where(F.col("shop_id") == F.lit(shop_id)).select(
        "target_id", "employee_id", "employee_name"
    )
    sales = order_taker_frame(t, p).select(
        F.col("shop_id").alias("sale_shop_id"),
        F.col("employee_id").alias("s_id"),
        F.col("employee_name").alias("s_name"),
        F.col("total_sale"),
    )
    # Qualifying sales: id or name on the roster (roster sets are small).
    ids = roster.select(F.col("employee_id").alias("q_id")).where(F.col("q_id").isNotNull()).distinct()
    names = roster.select(F.col("employee_name").alias("q_name")).where(F.col("q_name").isNotNull()).distinct()
    qualifying = (
        sales.join(ids, sales["s_id"] == ids["q_id"], "left")
        .join(names, sales["s_name"] == names["q_name"], "left")
        .where(F.col("q_id").isNotNull() | F.col("q_name").isNotNull())
        .drop("q_id", "q_name")
    )
    # A full outer join keeps qualifying rows without a roster partner, so
    # "is any row qualifying" is a flag over this one small joined frame
    # (bounded by the roster and its qualifying sales).
    both = roster.join(
        qualifying,
        (roster["employee_id"] == qualifying["s_id"]) & (roster["employee_name"] == qualifying["s_name"]),
        "full_outer",
    )
    any_qualifying = F.max(F.col("s_id").isNotNull().cast("int")).over(Window.partitionBy())
    out = (
        both.withColumn("_any", any_qualifying)
        .where((F.col("_any") == 1) & F.col("target_id").isNotNull())
        .withColumn("current_sale", F.coalesce("total_sale", _zero(28)))
        .withColumn("commission", F.col("current_sale") * F.lit(rate))
    )
    return conform(
        out,
        "target_id BIGINT, employee_id BIGINT, employee_name STRING, sale_shop_id BIGINT, "
        "current_sale DECIMAL(28,2), commission DECIMAL(38,4)",
    )


def employee_rollup_report(spark, source, params: ReportParams | None = None, **kw) -> DataFrame:
    """Nested branch then employee report: one row per order taker with their
    target (lowest target id of their key), and a total row per branch, from
    one grouping-sets aggregation."""
    p = params_from(params, **kw)
    t = load_tables(spark, source)
    rows = order_taker_frame(t, p)
    levels = rows.groupingSets(
        [["shop_id", "shop_name", "employee_id", "employee_name"], ["shop_id", "shop_name"]],
        "shop_id", "shop_name", "employee_id", "employee_name",
    ).agg(F.sum("total_sale").alias("total_sale"), F.grouping_id().alias("gid"))
    targets = (
        kind_rows(t, "employee")
        .groupBy("shop_id", "employee_id")
        .agg(F.min_by("monthly_target", "target_id").alias("first_target"))
    )
    out = (
        levels.join(targets, ["shop_id", "employee_id"], "left")
        .withColumn("level", F.when(F.col("gid") == 0, F.lit("employee")).otherwise(F.lit("branch")))
        .withColumn("target", F.when(F.col("gid") == 0, F.coalesce("first_target", _zero())))
    )
    return conform(
        out,
        "level STRING, shop_id BIGINT, shop_name STRING, employee_id BIGINT, employee_name STRING, "
        "total_sale DECIMAL(28,2), target DECIMAL(18,2)",
    )


def _overview_params(params: ReportParams | None, kw: dict) -> ReportParams:
    kw.setdefault("start", OVERVIEW_WINDOW[0])
    kw.setdefault("end", OVERVIEW_WINDOW[1])
    return params_from(params, **kw)


def _shop_totals_all(t: Tables, p: ReportParams) -> DataFrame:
    return report_bills(t, p, shops=False, mode=False).groupBy("shop_id").agg(F.sum("net_amount").alias("shop_total"))


def overview_branch_sales(spark, source, params: ReportParams | None = None, **kw) -> DataFrame:
    """Admin overview: window net sales of every active configured branch, 0 when none."""
    p = _overview_params(params, kw)
    t = load_tables(spark, source)
    branches = t.branch_setup.where(F.col("is_active")).select("shop_id", "branch_name")
    out = branches.join(_shop_totals_all(t, p), "shop_id", "left").withColumn(
        "total_sales", F.coalesce("shop_total", _zero(28))
    )
    return conform(out, "shop_id BIGINT, branch_name STRING, total_sales DECIMAL(28,2)")


def overview_employee_leaderboard(spark, source, params: ReportParams | None = None, n: int = 10,
                                  **kw) -> DataFrame:
    """Admin overview: top employees with targets, each credited with the whole
    window sales of the target's shop; names with no staff row read '0'."""
    p = _overview_params(params, kw)
    t = load_tables(spark, source)
    staff = t.staff.select(F.col("shop_employee_id").alias("employee_id"), "field_name")
    credited = (
        kind_rows(t, "employee")
        .select("shop_id", "employee_id")
        .join(staff, "employee_id", "left")
        .join(_shop_totals_all(t, p), "shop_id", "left")
        .groupBy(F.coalesce("field_name", F.lit("0")).alias("employee_name"))
        .agg(F.sum(F.coalesce("shop_total", _zero(28))).alias("total_sales"))
    )
    out = top_n(credited, n, [F.col("total_sales").desc_nulls_last(), F.col("employee_name").asc_nulls_last()])
    return conform(out, "rank INT, employee_name STRING, total_sales DECIMAL(38,2)")


def overview_category_leaderboard(spark, source, params: ReportParams | None = None, n: int = 10,
                                  **kw) -> DataFrame:
    """Admin overview: top target categories, each credited with the whole
    window sales of every shop that has a target for it (exact names)."""
    p = _overview_params(params, kw)
    t = load_tables(spark, source)
    credited = (
        kind_rows(t, "category")
        .select("shop_id", "category_name")
        .join(_shop_totals_all(t, p), "shop_id", "left")
        .groupBy(F.coalesce("category_name", F.lit("0")).alias("category_name"))
        .agg(F.sum(F.coalesce("shop_total", _zero(28))).alias("total_sales"))
    )
    out = top_n(credited, n, [F.col("total_sales").desc_nulls_last(), F.col("category_name").asc_nulls_last()])
    return conform(out, "rank INT, category_name STRING, total_sales DECIMAL(38,2)")
