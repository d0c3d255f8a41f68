"""What the payloads of the QR app's orders hold: ordered items, and totals to check against the bills."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.json_text import is_json_object, json_amount, json_values, mark_strings
from tillpoint.functions.names import first_chars
from tillpoint.functions.times import wall_micros
from tillpoint.operators.shape import conform
from tillpoint.plans.common import bills_current
from tillpoint.plans.upkeep import month_part
from tillpoint.session import work_root
from tillpoint.sources.parts import PartedTables
from tillpoint.sources.schemas import APP_ORDERS
from tillpoint.sources.tables import load_tables

ITEMS = "id BIGINT, line_no INT, external_order_id STRING, created_at TIMESTAMP_NTZ, sku STRING, qty BIGINT"


def ordered_items(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The items of all readable orders, and the unreadable orders with ``reason``.

    An order is readable when its payload is one well-formed JSON object with an array under ``items``.
    Elements that are no objects keep their place in the count and give no row. ``sku`` counts only as text,
    ``qty`` only as a whole number.
    """
    items = json_values(mark_strings("payload"), "`~items` ARRAY<STRING>")["~items"]
    parsed = orders.withColumn("reason", F.when(~is_json_object("payload"), "no JSON object").when(items.isNull(), "no items"))
    each = parsed.where("reason is null").select("id", "external_order_id", "created_at", F.posexplode(items).alias("at", "item"))
    value = json_values("item", "`~sku` STRING, `~qty` BIGINT")
    rows = each.where(F.startswith("item", F.lit("{"))).select(
        "id", (F.col("at") + 1).alias("line_no"), "external_order_id", "created_at", value.alias("value"))
    text = F.when(F.startswith("value.~sku", F.lit("~")), F.substring("value.~sku", 2, 1 << 30))
    return rows.withColumn("sku", text).withColumn("qty", F.col("value.~qty")), parsed.where("reason is not null")


def ingest_app_order_items(spark, source, root: str | None = None) -> DataFrame:
    """Writes the items ordered through the QR app, by month of the order, and sets unreadable orders aside as a
    whole, both in one commit under ``root`` (by default a new folder in the session's shared one)."""
    store = PartedTables(spark, root or f"{work_root(spark)}/app-items-{uuid.uuid4().hex}")
    items, unreadable = ordered_items(load_tables(spark, source).app_orders)
    month = month_part("created_at")
    store.commit(store.stage("items", items.withColumn("part", month), ITEMS),
                 store.stage("unreadable", unreadable.withColumn("part", month), f"{APP_ORDERS}, reason STRING"))
    return store.read("items", ITEMS)


GAPS = (
    "external_order_id STRING, id BIGINT, app_total DECIMAL(18,2), bills BIGINT, billed_net DECIMAL(28,2), gap DECIMAL(29,2)"
)


def app_order_amount_gaps(spark, source) -> DataFrame:
    """App orders whose own total differs from what the outlets billed for them.

    Bills belong to the order named by the first six characters of their adjustment comment. Of several orders
    with one external id the latest with a readable total counts; orders without one are left out.
    """
    t = load_tables(spark, source)
    total = F.when(is_json_object("payload"), json_amount("payload", "total"))
    latest = t.app_orders.withColumn("total", total).where("total is not null").groupBy("external_order_id").agg(
        F.max(F.struct("created_at", "id", "total")).alias("order"))
    billed = bills_current(t).where("adjustment_comments is not null").groupBy(
        first_chars("adjustment_comments", 6).alias("external_order_id")).agg(
        F.count("*").alias("bills"), F.coalesce(F.sum("net_amount"), F.lit(0)).alias("billed_net"))
    both = latest.join(billed, "external_order_id").select(
        "external_order_id", "order.id", F.col("order.total").alias("app_total"), "bills", "billed_net")
    return conform(both.withColumn("gap", F.col("billed_net") - F.col("app_total")).where("gap != 0"), GAPS)


SUGGESTIONS = (
    "external_order_id STRING, sale_id BIGINT, shop_id BIGINT, invoice_no BIGINT, by_reference BOOLEAN, by_amount BOOLEAN, "
    "only_match BOOLEAN"
)


def app_order_match_suggestions(spark, source, minutes: int = 60) -> DataFrame:
    """Bills that may belong to app orders which no bill refers to, from among those that refer to no order.

    A bill fits ``by_reference`` if its own reference field names the order, and ``by_amount`` if its shop and net
    amount are those of the payload and it was sold within ``minutes`` after the order came in. ``only_match``
    marks pairs in which neither side has another candidate.
    """
    t = load_tables(spark, source)
    work_root(spark)
    key = ["sale_id", "shop_id", "invoice_no"]
    bills = bills_current(t).select(*key, "sale_date", "net_amount", "external_ref_id",
                                    first_chars("adjustment_comments", 6).alias("ref")).checkpoint()
    orders = t.app_orders.select("external_order_id", "created_at", F.when(is_json_object("payload"), F.col("payload")).alias("payload"))
    lost = orders.join(bills.select(F.col("ref").alias("external_order_id")), "external_order_id", "left_anti")
    known = orders.select(F.col("external_order_id").alias("ref")).distinct()
    free = bills.where("ref is null").union(bills.where("ref is not null").join(known, "ref", "left_anti").select(bills.columns))

    named = lost.select("external_order_id").distinct().join(
        free.where("external_ref_id is not null").withColumnRenamed("external_ref_id", "external_order_id"), "external_order_id")
    wanted = lost.select("external_order_id", "created_at", json_amount("payload", "outlet").alias("outlet"),
                         json_amount("payload", "total").alias("net_amount")).where("outlet = floor(outlet)")
    # sales and orders meet in steps of the allowed time, so a frequent amount does not pair all its orders and bills
    step = lambda time: F.floor(wall_micros(F.col(time)) / (minutes * 60_000_000))
    wanted = wanted.withColumn("shop_id", F.col("outlet").cast("long")).withColumn(
        "step", F.explode(F.array(step("created_at"), step("created_at") + 1)))
    late = wall_micros(F.col("sale_date")) - wall_micros(F.col("created_at"))
    priced = wanted.join(free.withColumn("step", step("sale_date")), ["shop_id", "net_amount", "step"]).where(
        (late >= 0) & (late <= minutes * 60_000_000))

    flags = named.select("external_order_id", *key, F.lit(True).alias("r"), F.lit(False).alias("a")).union(
        priced.select("external_order_id", *key, F.lit(False), F.lit(True)))
    pairs = flags.groupBy("external_order_id", *key).agg(F.max("r").alias("by_reference"), F.max("a").alias("by_amount"))
    count = lambda *by: F.count("*").over(Window.partitionBy(*by))
    return conform(pairs.withColumn("only_match", (count("external_order_id") == 1) & (count(*key) == 1)), SUGGESTIONS)
