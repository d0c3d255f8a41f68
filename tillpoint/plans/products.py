"""Product reports: allocation of net sales to report groups, gross line
value per group, fresh-meat sales per customer, per-line allocation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.allocation import allocate, line_value
from tillpoint.operators.shape import conform, top_n
from tillpoint.params import OVERVIEW_WINDOW, ReportParams, params_from
from tillpoint.plans.common import bills_current, lines_distinct, outlet_names, report_bills
from tillpoint.sources.tables import Tables, load_tables

ALLOCATION_BY_SHOP = (
    "shop_id BIGINT, shop_name STRING, field_name STRING, total_qty DECIMAL(28,2), allocated_net DOUBLE"
)


def _group_lines(t: Tables, bills: DataFrame, line_key: Sequence[str] = ("sale_id",)) -> DataFrame:
    """Allocated lines of ``bills`` (joined on ``line_key``, sale_id alone by
    default) matched to every item-list row with the same item id and code;
    the bill's shop is kept as ``bill_shop_id``."""
    alloc = allocate(bills, t.bill_lines, list(line_key), bill_cols=("shop_id", "net_amount"))
    if "shop_id" in line_key:
        alloc = alloc.withColumn("bill_shop_id", F.col("shop_id"))
    codes = t.barcodes.select("product_item_id", "product_code", "field_name")
    return alloc.join(codes, ["product_item_id", "product_code"])


def allocation_frame(t: Tables, p: ReportParams, line_key: Sequence[str] = ("sale_id",)) -> DataFrame:
    """Allocation rows per (shop, report group) for tables ``t`` and parameters ``p``."""
    lines = _group_lines(t, report_bills(t, p), line_key)
    per_group = lines.groupBy(F.col("bill_shop_id").alias("shop_id"), "field_name").agg(
        F.sum("qty").alias("total_qty"), F.sum("allocated_net").alias("allocated_net")
    )
    out = per_group.join(outlet_names(t), "shop_id", "left")
    return conform(out, ALLOCATION_BY_SHOP)


def product_allocation_by_shop(spark, source, params: ReportParams | None = None,
                               line_key: Sequence[str] = ("sale_id",), **kw) -> DataFrame:
    """Quantity and allocated net sales per shop and report group.

    Each bill's net amount is split over its lines by line-value share, the
    bill value counting every line with the bill's sale id. Lines meet the
    item list on item id and code, so a line whose code is stale or missing is
    not attributed to any group, and a repeated list row counts twice. Lines
    join bills on sale_id alone by default, so a sale id used by two shops
    joins across them; ``line_key=("sale_id", "shop_id")`` keeps each line to
    its own shop's bill.
    """
    p = params_from(params, **kw)
    return allocation_frame(load_tables(spark, source), p, line_key)


def top10_products(spark, source, params: ReportParams | None = None, n: int = 10, **kw) -> DataFrame:
    """The report groups with the largest allocated net sales over the selected shops."""
    p = params_from(params, **kw)
    t = load_tables(spark, source)
    per_group = allocation_frame(t, p).groupBy("field_name").agg(F.sum("allocated_net").alias("allocated_net"))
    out = top_n(per_group, n, [F.col("allocated_net").desc_nulls_last(), F.col("field_name").asc_nulls_last()])
    return conform(out, "rank INT, field_name STRING, allocated_net DOUBLE")


def overview_product_leaderboard(spark, source, params: ReportParams | None = None, n: int = 10,
                                 **kw) -> DataFrame:
    """Admin overview: top report groups by allocated net sales over all shops."""
    kw.setdefault("start", OVERVIEW_WINDOW[0])
    kw.setdefault("end", OVERVIEW_WINDOW[1])
    p = params_from(params, **kw)
    t = load_tables(spark, source)
    lines = _group_lines(t, report_bills(t, p, shops=False, mode=False))
    per_group = lines.groupBy("field_name").agg(F.sum("allocated_net").alias("total_sales"))
    out = top_n(per_group, n, [F.col("total_sales").desc_nulls_last(), F.col("field_name").asc_nulls_last()])
    return conform(out, "rank INT, field_name STRING, total_sales DOUBLE")


def _item_id_join_lines(t: Tables, p: ReportParams) -> DataFrame:
    """Lines of the window's current bills (sale_id alone, all shops) meeting
    every item-list row of their item id, with the join multiplicities kept.

    Instead of materialising the fan-out, bills are counted per sale id and
    list rows per (item, group); each line value is weighted by both counts,
    which gives the same sums as joining row by row.
    """
    bills_n = report_bills(t, p, shops=False, mode=False).groupBy("sale_id").agg(F.count(F.lit(1)).alias("n_bills"))
    groups_n = t.barcodes.groupBy("product_item_id", "field_name").agg(F.count(F.lit(1)).alias("n_rows"))
    weight = (F.col("n_bills") * F.col("n_rows")).cast("decimal(20,0)")
    return (
        lines_distinct(t)
        .join(bills_n, "sale_id")
        .join(groups_n, "product_item_id")
        .withColumn("w_qty", F.col("qty") * weight)
        .withColumn("w_value", line_value() * weight)
    )


def gross_sales_by_product(spark, source, params: ReportParams | None = None, **kw) -> DataFrame:
    """Gross line value (qty × unit price) per report group, joining the item
    list on item id only: every joined combination counts."""
    p = params_from(params, **kw)
    t = load_tables(spark, source)
    out = _item_id_join_lines(t, p).groupBy("field_name").agg(F.sum("w_value").alias("total_sales"))
    return conform(out, "field_name STRING, total_sales DECIMAL(38,4)")


def product_performance(spark, source, params: ReportParams | None = None, **kw) -> DataFrame:
    """Quantity sold and revenue per report group (item-id-only join, fan-out kept)."""
    p = params_from(params, **kw)
    t = load_tables(spark, source)
    out = _item_id_join_lines(t, p).groupBy("field_name").agg(
        F.sum("w_qty").alias("total_qty_sold"), F.sum("w_value").alias("total_revenue")
    )
    return conform(out, "field_name STRING, total_qty_sold DECIMAL(28,2), total_revenue DECIMAL(38,4)")


# Product names that start with this prefix form the fresh-meat line.
FRESH_PREFIX = "Fresh "


def fresh_items(t: Tables, products: Sequence[str] | None = None) -> DataFrame:
    """(product_item_id, item_name) of the chosen products (default: names
    beginning 'Fresh ')."""
    defs = t.product_defs
    if products is None:
        defs = defs.where(F.col("item_name").startswith(FRESH_PREFIX))
    else:
        defs = defs.where(F.col("item_name").isin(list(products)))
    return t.product_map.join(defs, "product_id").select("product_item_id", "item_name")


CUSTOMER_PRODUCT = (
    "cust_name STRING, item_name STRING, total_qty DECIMAL(28,2), total_revenue DECIMAL(38,4), "
    "total_sale_amount DECIMAL(28,2), number_of_sales BIGINT"
)


def customer_product_frame(t: Tables, p: ReportParams, products: Sequence[str] | None = None) -> DataFrame:
    """Fresh-product sales per customer for tables ``t`` and parameters ``p``."""
    bills = report_bills(t, p, shops=False).where(F.col("cust_name").isNotNull())
    bills = bills.select("sale_id", "shop_id", "cust_name", "net_amount")
    lines = lines_distinct(t).join(fresh_items(t, products), "product_item_id")
    joined = lines.join(bills, ["sale_id", "shop_id"])
    out = joined.groupBy("cust_name", "item_name").agg(
        F.sum("qty").alias("total_qty"),
        F.sum(line_value()).alias("total_revenue"),
        F.sum_distinct("net_amount").alias("total_sale_amount"),
        F.count_distinct("sale_id").alias("number_of_sales"),
    )
    return conform(out, CUSTOMER_PRODUCT)


def customer_product_sales(spark, source, params: ReportParams | None = None,
                           products: Sequence[str] | None = None, **kw) -> DataFrame:
    """Quantity, revenue and sale amounts per customer and fresh-meat product.

    ``total_sale_amount`` sums the distinct net amounts of the bills, so two
    bills of equal amount count once; this is the report's definition of sale amount).
    """
    p = params_from(params, **kw)
    return customer_product_frame(load_tables(spark, source), p, products)


LINE_ALLOCATION = (
    "sale_line_item_id BIGINT, sale_id BIGINT, shop_id BIGINT, invoice_no BIGINT, product_item_id BIGINT, "
    "line_value DECIMAL(37,4), allocated_net DOUBLE"
)


def line_allocation(spark, source) -> DataFrame:
    """Every current bill's net amount allocated to its lines by line value,
    lines joined on the full bill key (sale_id, shop_id), all dates."""
    t = load_tables(spark, source)
    out = allocate(bills_current(t), t.bill_lines, ["sale_id", "shop_id"],
                   bill_cols=("invoice_no", "net_amount"))
    return conform(out, LINE_ALLOCATION)
