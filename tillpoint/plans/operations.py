"""Reports on how the outlets are run: hours worked, cash books, complaints and days without sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.times import HOUR, wall_micros
from tillpoint.operators.shape import conform
from tillpoint.plans.common import bills_current
from tillpoint.session import work_root
from tillpoint.sources.tables import load_tables

STAFF_MONTH = (
    "employee_id BIGINT, month DATE, hours DOUBLE, bills BIGINT, net_sales DECIMAL(28,2), sales_per_hour DOUBLE"
)


def hours_worked(attendance: DataFrame) -> DataFrame:
    """``employee_id``, ``month`` and ``hours``: the time within the month that at least one of the employee's
    shifts covers.

    A shift needs an employee, a start and a later end. It is first divided at month ends, so that overlaps are
    found among one employee's shifts of one month.
    """
    shifts = attendance.where("employee_id is not null and time_out > time_in")
    month = lambda c: F.to_date(F.trunc(c, "month"))
    months = F.sequence(month("time_in"), month("time_out"), F.expr("interval 1 month"))
    parts = shifts.select("employee_id", "time_in", "time_out", F.explode(months).alias("month"))
    first, after = F.col("month").cast("timestamp_ntz"), F.add_months("month", 1).cast("timestamp_ntz")
    parts = parts.select("employee_id", "month", wall_micros(F.greatest("time_in", first)).alias("begin"),
                         wall_micros(F.least("time_out", after)).alias("end"))
    earlier = Window.partitionBy("employee_id", "month").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(earlier), F.col("begin"))
    new = parts.withColumn("new", F.greatest(F.col("end") - F.greatest("begin", covered), F.lit(0)))
    return new.groupBy("employee_id", "month").agg((F.sum("new") / HOUR).alias("hours")).where("hours > 0")


def staff_hours_and_sales(spark, source) -> DataFrame:
    """Hours worked, bills and net sales per employee and month, and sales per hour.

    Overlapping shifts count once, and one across midnight at a month's end is divided. Employees unknown to
    staff are listed, bills and shifts without an employee are not. ``sales_per_hour`` is null without hours.
    """
    t = load_tables(spark, source)
    bills = bills_current(t).where("employee_id is not null").groupBy(
        "employee_id", F.to_date(F.trunc("sale_date", "month")).alias("month"))
    sold = bills.agg(F.count("*").alias("bills"), F.coalesce(F.sum("net_amount"), F.lit(0)).alias("net_sales"))
    both = hours_worked(t.attendance).join(sold, ["employee_id", "month"], "full").fillna(0, ["hours", "bills", "net_sales"])
    per_hour = F.when(F.col("hours") > 0, F.col("net_sales").cast("double") / F.col("hours"))
    return conform(both.withColumn("sales_per_hour", per_hour), STAFF_MONTH)


BREAKS = (
    "closing_id BIGINT, shop_id BIGINT, tr_type STRING, closing_date TIMESTAMP_NTZ, previous_closing_id BIGINT, "
    "amount_gap DECIMAL(19,2), date_differs BOOLEAN"
)


def cash_closing_breaks(spark, source) -> DataFrame:
    """Closings of a cash or bank book that do not carry on from the closing before them.

    Each closing repeats the date and amount of the one before. A difference in the amount is ``amount_gap``; a
    different date means that a closing was deleted or made twice. A book's first closing has nothing to carry
    on from. Closings at one time follow each other by id.
    """
    closings = load_tables(spark, source).cash_closing.where("shop_id is not null")
    book = Window.partitionBy("shop_id", "tr_type").orderBy("closing_date", "closing_id")
    before = lambda c: F.lag(c).over(book)
    compared = closings.select(
        "closing_id", "shop_id", "tr_type", "closing_date", before("closing_id").alias("previous_closing_id"),
        (F.col("last_closing_amount") - before("closing_amount")).alias("amount_gap"),
        (~F.col("last_closing_date").eqNullSafe(before("closing_date"))).alias("date_differs"))
    return conform(compared.where("previous_closing_id is not null and (amount_gap != 0 or date_differs)"), BREAKS)


COMPLAINTS = (
    "shop_id BIGINT, month DATE, complaints BIGINT, repeats BIGINT, bills BIGINT, per_1000_bills DOUBLE"
)


def repeat_complaints(spark, source, days: int = 30) -> DataFrame:
    """Complaints per shop and month, how many of them are repeats, and their number per thousand bills.

    A complaint is a repeat when its customer complained at any shop in the ``days`` times 24 hours before; of
    two at one time the one with the larger id is the later. Complaints without a shop have rows of their own.
    Those without a customer are never repeats, and spread over all tasks.
    """
    t = load_tables(spark, source)
    complaints = t.shop_incidents.where("kind = 'complaint' and occurred_at is not null")
    nobody = F.when(F.col("customer_id").isNull(), F.col("incident_id"))
    before = F.lag("occurred_at").over(Window.partitionBy("customer_id", nobody).orderBy("occurred_at", "incident_id"))
    recent = F.coalesce(before >= F.col("occurred_at") - F.expr(f"interval {int(days)} days"), F.lit(False))
    counted = complaints.withColumn("repeat", recent & F.col("customer_id").isNotNull()).groupBy(
        "shop_id", F.to_date(F.trunc("occurred_at", "month")).alias("month")).agg(
        F.count("*").alias("complaints"), F.count_if("repeat").alias("repeats"))
    bills = bills_current(t).groupBy("shop_id", F.to_date(F.trunc("sale_date", "month")).alias("month")).agg(
        F.count("*").alias("bills"))
    rated = counted.join(bills, ["shop_id", "month"], "left").fillna(0, ["bills"])
    return conform(rated.withColumn("per_1000_bills", F.try_divide(F.col("complaints") * 1000.0, "bills")), COMPLAINTS)


def missing_sales_days(spark, source) -> DataFrame:
    """Unbroken stretches of days on which an active branch has no bill at the central store, within the period
    from the first to the last day with a bill of any shop.

    They are found between neighbouring days with sales, so no row is made for a day without any.
    """
    t = load_tables(spark, source)
    work_root(spark)
    days = bills_current(t).select("shop_id", F.to_date("sale_date").alias("day")).distinct().checkpoint()
    period = days.agg(F.date_sub(F.min("day"), 1).alias("before"), F.date_add(F.max("day"), 1).alias("after")).first()
    active = t.branch_setup.where("is_active").select("shop_id").distinct()
    ends = active.select("shop_id", F.explode(F.array(*[F.lit(period[c]).cast("date") for c in ("before", "after")])).alias("day"))
    following = F.lead("day").over(Window.partitionBy("shop_id").orderBy("day"))
    gaps = days.join(active, "shop_id", "left_semi").union(ends).select("shop_id", "day", following.alias("next"))
    return gaps.where(F.date_diff("next", "day") > 1).select(
        "shop_id", F.date_add("day", 1).alias("first_day"), F.date_sub("next", 1).alias("last_day"),
        (F.date_diff("next", "day") - 1).alias("days"))
