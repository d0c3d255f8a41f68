"""What sells together, and what the outlets earn on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.filters import ts_literal
from tillpoint.operators.shape import conform
from tillpoint.plans.common import bills_where, lines_distinct
from tillpoint.session import work_root
from tillpoint.sources.tables import load_tables

PAIRS = (
    "product_a BIGINT, product_b BIGINT, baskets_both BIGINT, baskets_a BIGINT, baskets_b BIGINT, lift DOUBLE"
)


def products_bought_together(spark, source) -> DataFrame:
    """Pairs of products that share a bill: the bills with both and with each, and ``lift``, how many times more
    often they meet than by chance.

    A basket is a sale of one shop with its distinct products, so repeated lines and bills change nothing and
    even the largest basket has no more products than the chain sells. Baskets with the same products are
    counted first and paired once.
    """
    t = load_tables(spark, source)
    work_root(spark)
    lines = t.bill_lines.where("qty > 0").select("sale_id", "shop_id", "product_item_id").join(t.product_map, "product_item_id")
    sold = lines.join(t.bills.select("sale_id", "shop_id"), ["sale_id", "shop_id"], "left_semi")
    baskets = sold.groupBy("sale_id", "shop_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    kinds = baskets.groupBy("products").agg(F.count("*").alias("n")).checkpoint()
    items = kinds.select("products", "n", F.posexplode("products").alias("at", "product_a"))
    single = items.groupBy("product_a").agg(F.sum("n").alias("baskets_a")).checkpoint()
    rest = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = items.select("product_a", F.explode(rest).alias("product_b"), "n").groupBy("product_a", "product_b").agg(
        F.sum("n").alias("baskets_both"))
    total = kinds.agg(F.sum("n").cast("double")).scalar()
    both = pairs.join(single, "product_a").join(single.toDF("product_b", "baskets_b"), "product_b")
    lift = F.col("baskets_both") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return conform(both.withColumn("lift", lift), PAIRS)


PROFIT = (
    "shop_id BIGINT, net_sales DECIMAL(28,2), goods_cost DECIMAL(38,4), waste_cost DECIMAL(38,4), "
    "gross_profit DECIMAL(38,4), uncosted_lines BIGINT"
)


def shop_profit_and_loss(spark, source, month: str = "2026-01") -> DataFrame:
    """A month's net sales per shop less the cost of goods sold and of goods thrown away.

    An item costs what its latest transfer before the month's end cost. Lines count once, and only if their sale
    has a current bill in the month; those without a known cost add nothing and are counted in
    ``uncosted_lines``. Shops with sales or waste in the month are listed.
    """
    t = load_tables(spark, source)
    first = dt.date.fromisoformat(f"{month}-01")
    start, end = ts_literal(first), ts_literal((first + dt.timedelta(days=31)).replace(day=1))
    within = lambda c: (F.col(c) >= start) & (F.col(c) < end)
    costs = t.stock_moves.where(F.col("cost_price").isNotNull() & (F.col("str_date") < end)).groupBy("product_item_id").agg(
        F.max(F.struct("str_date", "str_item_id", "cost_price"))["cost_price"].alias("unit_cost"))
    bills = bills_where(t, within("sale_date"))
    lines = lines_distinct(t).join(bills.select("sale_id", "shop_id"), ["sale_id", "shop_id"], "left_semi")
    waste = t.shop_incidents.where((F.col("kind") == "wastage") & F.col("shop_id").isNotNull() & within("occurred_at"))
    moved = lines.select("shop_id", "product_item_id", "qty", F.lit(True).alias("sold")).union(
        waste.select("shop_id", "product_item_id", "qty", F.lit(False))).join(costs, "product_item_id", "left")
    cost = F.coalesce(F.col("qty") * F.col("unit_cost"), F.lit(0))
    spent = moved.groupBy("shop_id").agg(
        F.sum(F.when(F.col("sold"), cost)).alias("goods_cost"), F.sum(F.when(~F.col("sold"), cost)).alias("waste_cost"),
        F.count_if(F.col("sold") & F.col("unit_cost").isNull()).alias("uncosted_lines"))
    earned = bills.groupBy("shop_id").agg(F.sum("net_amount").alias("net_sales"))
    zero = F.lit(0)
    out = earned.join(spent, "shop_id", "full").select("shop_id", *[
        F.coalesce(c, zero).alias(c) for c in ("net_sales", "goods_cost", "waste_cost", "uncosted_lines")])
    return conform(out.withColumn("gross_profit", F.col("net_sales") - F.col("goods_cost") - F.col("waste_cost")), PROFIT)
