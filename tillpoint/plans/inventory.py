"""Stock and transfer reports: stock levels, reorder alerts, latest moves,
transfer previews and discrepancies, days of stock cover."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.times import HOUR, wall_micros
from tillpoint.operators.current import distinct_by
from tillpoint.operators.filters import ts_literal, window_condition
from tillpoint.operators.shape import conform, top_n
from tillpoint.params import as_date
from tillpoint.plans.common import bills_where
from tillpoint.sources.tables import Tables, load_tables

STOCK_ROW = (
    "shop_inventory_id BIGINT, shop_id BIGINT, product_item_id BIGINT, item_name STRING, "
    "quantity DECIMAL(18,2), closing_inv DECIMAL(18,2)"
)


def _stock_with_names(t: Tables) -> DataFrame:
    # The stock report joins the inventory item id against the product id
    # directly (two id spaces that overlap in value); stock rows whose item
    # id is no product id drop out.
    names = t.product_defs.select(F.col("product_id").alias("product_item_id"), "item_name")
    return t.shop_stock.join(names, "product_item_id")


def stock_levels(spark, source) -> DataFrame:
    """Stock snapshot rows with the product name."""
    return conform(_stock_with_names(load_tables(spark, source)), STOCK_ROW)


def low_stock_alerts(spark, source) -> DataFrame:
    """Stock rows at or below their reorder level (nulls never qualify)."""
    rows = _stock_with_names(load_tables(spark, source)).where(F.col("quantity") <= F.col("closing_inv"))
    return conform(rows, STOCK_ROW)


def moves_distinct(t: Tables) -> DataFrame:
    """Stock transfer lines with repeated rows once."""
    return distinct_by(t.stock_moves, ["str_item_id"])


LATEST_MOVES = (
    "rank INT, str_item_id BIGINT, str_id BIGINT, str_name STRING, str_date TIMESTAMP_NTZ, product_item_id BIGINT, "
    "product_name STRING, requested_qty DECIMAL(18,2), sent_qty DECIMAL(18,2), received_qty DECIMAL(18,2), "
    "from_shop BIGINT, to_shop BIGINT, product_price DECIMAL(18,2), cost_price DECIMAL(18,2)"
)


def latest_stock_moves(spark, source, n: int = 50) -> DataFrame:
    """The most recent stock transfer lines, newest transfer first, with product names."""
    t = load_tables(spark, source)
    order = [F.col("str_date").desc(), F.col("str_id").desc(), F.col("str_item_id").asc()]
    head = top_n(moves_distinct(t), n, order)
    names = t.product_defs.select(F.col("product_id").alias("product_item_id"), F.col("item_name").alias("product_name"))
    out = head.join(names, "product_item_id", "left").select(
        "*",
        F.col("str_quantity").alias("requested_qty"),
        F.col("dispatch_quantity").alias("sent_qty"),
        F.col("receive_quantity").alias("received_qty"),
        F.col("dispatch_shop_id").alias("from_shop"),
        F.col("receive_shop_id").alias("to_shop"),
    )
    return conform(out, LATEST_MOVES)


TRANSFER_WINDOW = (_dt.date(2026, 1, 1), _dt.date(2026, 1, 31))


def transfer_preview(spark, source, start=TRANSFER_WINDOW[0], end=TRANSFER_WINDOW[1], n: int = 10) -> DataFrame:
    """The first transfers (smallest transfer id) dated in the window."""
    t = load_tables(spark, source)
    transfers = (
        t.stock_moves.where(window_condition("str_date", as_date(start), as_date(end)))
        .select("str_id", "str_name", "str_date")
        .distinct()
    )
    out = top_n(transfers, n, [F.col("str_id").asc(), F.col("str_name").asc(), F.col("str_date").asc()])
    return conform(out, "str_id BIGINT, str_name STRING, str_date TIMESTAMP_NTZ")


def transfer_discrepancies(spark, source) -> DataFrame:
    """Per route: lines received short or over, net shortfall and its value at cost."""
    t = load_tables(spark, source)
    d, r = F.col("dispatch_quantity"), F.col("receive_quantity")
    diff = d - r
    out = (
        moves_distinct(t)
        .where(d.isNotNull() & r.isNotNull() & (d != r))
        .groupBy("dispatch_shop_id", "receive_shop_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(diff).alias("shortfall_qty"),
            F.coalesce(F.sum(diff * F.col("cost_price")), F.lit(0).cast("decimal(38,4)")).alias("shortfall_value"),
        )
    )
    return conform(
        out,
        "dispatch_shop_id BIGINT, receive_shop_id BIGINT, lines BIGINT, shortfall_qty DECIMAL(29,2), "
        "shortfall_value DECIMAL(38,4)",
    )


AS_OF = _dt.datetime(2026, 7, 1)


def stock_cover_days(spark, source, as_of=AS_OF, days: int = 28) -> DataFrame:
    """Days of stock left per stock row at the item's selling rate in that
    shop over the ``days`` before ``as_of``."""
    t = load_tables(spark, source)
    as_of = as_of if isinstance(as_of, _dt.datetime) else _dt.datetime.fromisoformat(str(as_of))
    lo = ts_literal(as_of - _dt.timedelta(days=days))
    bills = bills_where(t, (F.col("sale_date") >= lo) & (F.col("sale_date") < ts_literal(as_of)))
    sold = (
        t.bill_lines.join(bills.select("sale_id", "shop_id", "invoice_no"), ["sale_id", "shop_id"])
        .distinct()  # line repeats, after the join has dropped the other dates
        .groupBy("shop_id", "product_item_id")
        .agg(F.sum("qty").alias("sold"))
    )
    rate = F.col("sold_28d").cast("double") / F.lit(float(days))
    out = (
        t.shop_stock.join(sold, ["shop_id", "product_item_id"], "left")
        .withColumn("sold_28d", F.coalesce("sold", F.lit(0).cast("decimal(28,2)")))
        .withColumn(
            "cover_days",
            F.when((F.col("sold_28d") > 0) & F.col("quantity").isNotNull(), F.col("quantity").cast("double") / rate),
        )
    )
    return conform(
        out,
        "shop_inventory_id BIGINT, shop_id BIGINT, product_item_id BIGINT, quantity DECIMAL(18,2), "
        "sold_28d DECIMAL(28,2), cover_days DOUBLE",
    )


def latest_costs(t: Tables) -> DataFrame:
    """The cost price of each item on its most recent transfer line with a
    cost (newest transfer date, then transfer id, then line id)."""
    priced = moves_distinct(t).where(F.col("cost_price").isNotNull() & F.col("product_item_id").isNotNull())
    return priced.groupBy("product_item_id").agg(
        F.max_by("cost_price", F.struct("str_date", "str_id", "str_item_id")).alias("unit_cost")
    )


STOCK_VALUE = (
    "shop_id BIGINT, stock_rows BIGINT, total_quantity DECIMAL(28,2), valued_rows BIGINT, "
    "stock_value DECIMAL(38,4), unvalued_rows BIGINT"
)


def stock_valuation_by_shop(spark, source) -> DataFrame:
    """Stock value per shop: every stock row's quantity at its item's latest
    transfer cost. Rows without a quantity or without any known cost are
    counted as unvalued; negative quantities are valued as they stand."""
    t = load_tables(spark, source)
    valued = F.col("quantity").isNotNull() & F.col("unit_cost").isNotNull()
    out = (
        t.shop_stock.join(latest_costs(t), "product_item_id", "left")
        .groupBy("shop_id")
        .agg(
            F.count(F.lit(1)).alias("stock_rows"),
            F.sum("quantity").alias("total_quantity"),
            F.count_if(valued).alias("valued_rows"),
            F.coalesce(F.sum(F.col("quantity") * F.col("unit_cost")), F.lit(0).cast("decimal(38,4)")).alias("stock_value"),
            F.count_if(~valued).alias("unvalued_rows"),
        )
    )
    return conform(out, STOCK_VALUE)


LEAD_TIMES = (
    "dispatch_shop_id BIGINT, receive_shop_id BIGINT, timed_lines BIGINT, under_way BIGINT, clock_errors BIGINT, "
    "avg_hours DOUBLE, median_hours DOUBLE, p90_hours DOUBLE, max_hours DOUBLE"
)


def transfer_lead_times(spark, source) -> DataFrame:
    """Per route between shops: how many hours transferred lines take from dispatch to receipt, how many are
    still under way, and how many were received before dispatch by their clocks.

    Median and 90th percentile are lead times that occur: the shortest that at least half, or nine tenths, of
    the timed lines do not exceed. Lines are counted by full hours first and ranked only within an hour, so a
    busy route is neither held in memory nor sorted in one task.
    """
    t = load_tables(spark, source)
    route = ["dispatch_shop_id", "receive_shop_id"]
    lines = moves_distinct(t).select("str_item_id", *route).join(t.transfer_times, "str_item_id")
    micros = wall_micros(F.col("received_at")) - wall_micros(F.col("dispatched_at"))
    lines = lines.select(*route, micros.alias("micros"), F.floor(micros / HOUR).alias("hour"),
                         (F.col("dispatched_at").isNotNull() & F.col("received_at").isNull()).alias("under_way"))
    timed = F.col("micros") >= 0
    by_hour = lines.groupBy(*route, F.when(timed, F.col("hour")).alias("hour")).agg(
        F.count_if(timed).alias("timed"), F.count_if("under_way").alias("under_way"), F.count_if(F.col("micros") < 0).alias("errors"),
        F.sum(F.when(timed, F.col("micros"))).alias("total"), F.max(F.when(timed, F.col("micros"))).alias("longest"))
    hours = by_hour.where("timed > 0").withColumns({
        "upto": F.sum("timed").over(Window.partitionBy(*route).orderBy("hour")), "n": F.sum("timed").over(Window.partitionBy(*route))})
    place = F.row_number().over(Window.partitionBy(*route, "hour").orderBy("micros"))
    ranked = lines.where(timed).withColumn("place", place).join(
        hours.select(*route, "hour", (F.col("upto") - F.col("timed")).alias("before"), "n"), [*route, "hour"])
    at = lambda tenths: F.max(F.when(F.col("before") + F.col("place") == F.expr(f"(n * {tenths} + 9) div 10"), F.col("micros")))
    quantiles = ranked.groupBy(*route).agg(at(5).alias("median"), at(9).alias("p90"))
    totals = by_hour.groupBy(*route).agg(*[F.sum(c).alias(c) for c in ("timed", "under_way", "errors", "total")],
                                         F.max("longest").alias("longest"))
    out = totals.join(quantiles, route, "left").select(
        *route, F.col("timed").alias("timed_lines"), "under_way", F.col("errors").alias("clock_errors"),
        F.try_divide(F.col("total"), F.col("timed") * HOUR).alias("avg_hours"),
        *[(F.col(c) / HOUR).alias(f"{name}_hours") for c, name in (("median", "median"), ("p90", "p90"), ("longest", "max"))])
    return conform(out, LEAD_TIMES)


TRANSFER_PLAN = "product_item_id BIGINT, from_shop_id BIGINT, to_shop_id BIGINT, quantity DECIMAL(19,2)"


def stock_transfer_plan(spark, source) -> DataFrame:
    """Transfers that bring items below their reorder level back up to it from what other outlets hold above theirs.

    Needs are served one after another, the largest first, by the shops that can spare most; ties go to the smaller
    shop. Laid end to end in these orders, needs and spare amounts of an item are two rulers: a shop sends another
    what their two stretches have in common, so no row has to wait for the one before.
    """
    t = load_tables(spark, source)
    latest = t.shop_stock.groupBy("shop_id", "product_item_id").agg(
        F.max(F.struct("shop_inventory_id", "quantity", "closing_inv")).alias("row"))
    over = latest.select("product_item_id", "shop_id", (F.col("row.quantity") - F.col("row.closing_inv")).alias("over")).where("over != 0")
    side = F.col("over") > 0
    order = Window.partitionBy("product_item_id", side).orderBy(F.abs("over").desc(), "shop_id")
    upto = F.sum(F.abs("over")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    laid = over.withColumn("upto", upto).withColumn("start", F.col("upto") - F.abs("over"))
    stretch = lambda rows, name: rows.select("product_item_id", F.col("shop_id").alias(f"{name}_shop_id"),
                                             F.col("start").alias(f"{name}_start"), F.col("upto").alias(f"{name}_upto"))
    both = stretch(laid.where(side), "from").join(stretch(laid.where(~side), "to"), "product_item_id")
    common = F.least("from_upto", "to_upto") - F.greatest("from_start", "to_start")
    return conform(both.withColumn("quantity", common).where("quantity > 0"), TRANSFER_PLAN)
