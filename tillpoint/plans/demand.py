"""Forecasts of what the outlets will sell, to plan kitchens and orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.shape import conform
from tillpoint.plans.common import lines_distinct
from tillpoint.session import work_root
from tillpoint.sources.tables import Tables, load_tables

DEMAND = "shop_id BIGINT, product_id BIGINT, day DATE, quantity DOUBLE"


def sold_by_weekday(t: Tables, as_of: Column, days: int) -> DataFrame:
    """Quantity sold per shop, product and weekday (0 is Monday) in the ``days`` before ``as_of``, as far as the
    central store knew at that time.

    A line is sold at the latest sale date among its bill's rows. Lines without a bill or product are left out.
    """
    known = t.bills.where(F.col("synced_at") < as_of).groupBy("sale_id", "shop_id").agg(F.max("sale_date").alias("sold_at"))
    recent = known.where((F.col("sold_at") >= as_of - F.expr(f"interval {int(days)} days")) & (F.col("sold_at") < as_of))
    products = t.product_map.select("product_item_id", "product_id").distinct()
    return lines_distinct(t).join(recent, ["sale_id", "shop_id"]).join(products, "product_item_id").groupBy(
        "shop_id", "product_id", F.weekday("sold_at").alias("weekday")).agg(F.sum("qty").cast("double").alias("sold"))


def item_demand_forecast(spark, source, as_of: str = "2026-06-22 00:00", history_days: int = 84,
                         pair_units: float = 100, weekday_units: float = 1000) -> DataFrame:
    """Forecast quantity per shop, product and day for the seven days from ``as_of``.

    Most products sell a few times a month in one shop, so their own mean says little. The expected quantity is
    the shop's total times the product's share in the chain; a pair's own sales move it the more, the larger it
    is against ``pair_units``. The weekdays' shares are the chain's in the same way, until a shop has sold many
    times ``weekday_units``. Pairs without a sale in the history have no rows. Returned goods lower the sums, but
    no forecast falls below 0. A bill table that holds only current bills forgets what was known before a
    correction: use it for forecasts from now on, not for past dates.
    """
    t = load_tables(spark, source)
    work_root(spark)
    start = F.lit(as_of).cast("timestamp_ntz")
    sold = sold_by_weekday(t, start, history_days).checkpoint()
    total = lambda name, *by: sold.groupBy(*by).agg(F.greatest(F.sum("sold"), F.lit(0.0)).alias(name))
    everything = F.lit(total("everything").first()[0])
    pairs = total("own", "shop_id", "product_id").join(total("shop", "shop_id"), "shop_id").join(
        total("product", "product_id"), "product_id")
    ahead = F.explode(F.sequence(F.to_date(start), F.date_add(F.to_date(start), 6)))
    days = pairs.withColumn("day", ahead).withColumn("weekday", F.weekday("day"))
    days = days.join(total("chain_weekday", "weekday"), "weekday", "left").join(
        total("shop_weekday", "shop_id", "weekday"), ["shop_id", "weekday"], "left").fillna(0.0, ["chain_weekday", "shop_weekday"])
    ratio = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    expected = ratio(F.col("shop") * F.col("product"), everything)
    period = expected * ratio(F.col("own") + pair_units, expected + pair_units)
    usual = ratio(F.col("chain_weekday"), everything)
    share = ratio(F.col("shop_weekday") + weekday_units * usual, F.col("shop") + weekday_units)
    return conform(days.withColumn("quantity", period * share * 7 / history_days), DEMAND)
