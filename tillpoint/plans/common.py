"""Building blocks shared by the report plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.current import current_bills, distinct_by
from tillpoint.operators.filters import exclude_blocked, in_shops, window_condition
from tillpoint.params import ReportParams
from tillpoint.sources.schemas import BILL_KEY
from tillpoint.sources.tables import Tables

UNASSIGNED = "Online/Unassigned"


def bills_current(t: Tables) -> DataFrame:
    """Current bills: exact repeats once, the latest version of every key.

    A curated bill table (``Tables(..., bills_are_current=True)``) is used as
    it is, so its month partitions prune the report window."""
    if t.bills_are_current:
        return t.bills
    return current_bills(t.bills)


def bills_where(t: Tables, on_sale_date: Column) -> DataFrame:
    """Current bills that meet a condition on ``sale_date``.

    Every version of a bill has to take part in choosing the current one, but
    versions outside the condition only need the columns that decide
    (``sale_date`` comes first among equal versions): the others are blanked,
    so the shuffle carries full rows for the selected dates only."""
    if t.bills_are_current:
        return t.bills.where(on_sale_date)
    deciding = {*BILL_KEY, "synced_at", "net_amount", "sale_date"}
    slim = t.bills.select(*[c if c in deciding else F.when(on_sale_date, F.col(c)).alias(c) for c in t.bills.columns])
    return current_bills(slim).where(on_sale_date)


def window_bills(t: Tables, p: ReportParams) -> DataFrame:
    """Current bills with ``start <= sale_date <= end``.

    On a curated bill table partitioned by ``sale_month`` the matching month
    range is added as a partition filter, so only those months are listed
    and read."""
    df = bills_where(t, window_condition("sale_date", p.start, p.end, p.end_inclusive_day))
    if "sale_month" in df.columns:
        lo = F.trunc(F.lit(p.start), "month")
        hi = F.trunc(F.lit(p.end), "month")
        df = df.where(F.col("sale_month").between(lo, hi))
    return df


def report_bills(t: Tables, p: ReportParams, shops: bool = True, mode: bool = True) -> DataFrame:
    """Current bills in the report window, optionally limited to the selected
    branches and with the Filtered-mode exclusions."""
    df = window_bills(t, p)
    if shops:
        df = in_shops(df, p.shop_ids)
    if mode:
        df = exclude_blocked(df, p)
    return df


def lines_distinct(t: Tables) -> DataFrame:
    """Bill lines with repeated rows once (rows sharing a line id are copies)."""
    return distinct_by(t.bill_lines, ["sale_line_item_id"])


def with_staff(bills: DataFrame, t: Tables) -> DataFrame:
    """Attach the staff row of each bill's employee (left join, no fan-out:
    staff ids are unique). Adds ``staff_id``, ``staff_name``, ``staff_type``.

    Bills without an employee (online orders can be a large share) take a
    stand-in join key spread by the bill's hash, with the match still
    requiring an employee id, so when staff is too large to broadcast they do
    not all land in the single partition of the null key.
    """
    staff = t.staff.select(
        F.col("shop_employee_id").alias("staff_id"),
        F.col("field_name").alias("staff_name"),
        F.col("employee_type_id").alias("staff_type"),
    )
    spread = F.xxhash64(*[F.col(c) for c in bills.columns[:3]])
    keyed = bills.withColumn("_emp_key", F.coalesce(F.col("employee_id"), spread))
    cond = (keyed["_emp_key"] == staff["staff_id"]) & keyed["employee_id"].isNotNull()
    return keyed.join(staff, cond, "left").drop("_emp_key")


def order_taker_columns(df: DataFrame) -> DataFrame:
    """``employee_id`` = matched staff id or 0; ``employee_name`` = staff name or
    the unassigned label (unknown id, missing id or a staff row without name)."""
    return df.withColumn("employee_id", F.coalesce(F.col("staff_id"), F.lit(0).cast("bigint"))).withColumn(
        "employee_name", F.coalesce(F.col("staff_name"), F.lit(UNASSIGNED))
    )


def outlet_names(t: Tables) -> DataFrame:
    """(shop_id, shop_name) of the outlets."""
    return t.outlets.select("shop_id", "shop_name")


def kind_rows(t: Tables, kind: str) -> DataFrame:
    """target_sheet rows of one kind (category, employee, customer_product, qr_roster)."""
    return t.target_sheet.where(F.col("kind") == F.lit(kind))
