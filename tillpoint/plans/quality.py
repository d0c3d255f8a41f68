"""Schema and key checks over the source tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.checks import duplicate_keys, null_counts, orphans, profile
from tillpoint.operators.shape import conform
from tillpoint.plans.common import bills_current, kind_rows
from tillpoint.sources.schemas import SCHEMAS
from tillpoint.sources.tables import load_tables


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


EXPECTED_BILL_COLUMNS = (
    "sale_id", "shop_id", "invoice_no", "sale_date", "gross_amount", "net_amount", "employee_id", "cust_name",
    "loyalty_card_no",
)
SCHEMA_DIFF = "table_name STRING, column_name STRING, status STRING"


def schema_diff(spark, source, table: str = "bills", expected: Sequence[str] = EXPECTED_BILL_COLUMNS) -> DataFrame:
    """Columns expected but missing from the table, and present but not
    expected (exact names); a missing table gives one 'no table' row."""
    t = load_tables(spark, source)
    try:
        actual = spark.read.parquet(t.path(table)).columns if t.folder else t.table(table).columns
        rows = [(table, c, "missing") for c in expected if c not in actual]
        rows += [(table, c, "extra") for c in actual if c not in set(expected)]
    except AnalysisException:
        rows = [(table, None, "no table")]
    return spark.createDataFrame(rows, SCHEMA_DIFF)


def key_violations(spark, source) -> DataFrame:
    """Key values held by more than one row in tables whose source declares
    the key unique."""
    t = load_tables(spark, source)
    checks = [
        (t.bills, ["sale_id", "shop_id", "invoice_no"], "bills_key"),
        (t.bill_lines, ["sale_line_item_id"], "bill_lines_key"),
        (t.app_orders, ["id"], "app_orders_key"),
        (t.stock_moves, ["str_item_id"], "stock_moves_key"),
        (t.shop_stock, ["shop_id", "product_item_id"], "shop_stock_item"),
        (t.branch_setup, ["shop_id"], "branch_key"),
        (kind_rows(t, "category"), ["shop_id", "category_id"], "category_target_key"),
        (kind_rows(t, "employee"), ["shop_id", "employee_id"], "employee_target_key"),
    ]
    out = _union([duplicate_keys(df, key, name) for df, key, name in checks])
    return conform(out, "check_name STRING, key_text STRING, row_count BIGINT")


def orphan_references(spark, source) -> DataFrame:
    """Rows whose reference points to no parent row, per relationship the
    reports rely on (one row per check, zeros included)."""
    t = load_tables(spark, source)
    checks = [
        (t.bill_lines, ["sale_id", "shop_id"], t.bills, ["sale_id", "shop_id"], "line_bill"),
        (t.bills, ["shop_id"], t.outlets, ["shop_id"], "bill_shop"),
        (t.bills, ["employee_id"], t.staff, ["shop_employee_id"], "bill_staff"),
        (t.bill_lines, ["product_item_id"], t.product_map, ["product_item_id"], "line_item"),
        (t.product_map, ["product_id"], t.product_defs, ["product_id"], "item_product"),
        (t.shop_stock, ["product_item_id"], t.product_map, ["product_item_id"], "stock_item"),
        (t.target_sheet, ["shop_id"], t.branch_setup, ["shop_id"], "target_branch"),
        (t.target_sheet, ["employee_id"], t.staff, ["shop_employee_id"], "target_staff"),
    ]
    out = _union([orphans(c, r, p, k, n) for c, r, p, k, n in checks])
    return conform(out, "check_name STRING, orphan_rows BIGINT, orphan_values BIGINT")


def null_violations(spark, source) -> DataFrame:
    """Nulls in columns declared NOT NULL or required by keys."""
    t = load_tables(spark, source)
    target_cols = {"category": ["shop_id", "category_id", "monthly_target"],
                   "employee": ["shop_id", "employee_id", "monthly_target"]}
    parts = [
        null_counts(t.bills, ["sale_id", "shop_id", "invoice_no", "sale_date"], "bills"),
        null_counts(t.bill_lines, ["sale_line_item_id", "shop_id", "sale_id", "qty"], "bill_lines"),
        null_counts(t.branch_setup, ["shop_id", "branch_name", "is_active"], "branch_setup"),
        null_counts(kind_rows(t, "category"), target_cols["category"], "category_targets"),
        null_counts(kind_rows(t, "employee"), target_cols["employee"], "employee_targets"),
    ]
    return conform(_union(parts), "table_name STRING, column_name STRING, null_count BIGINT")


#: The tables that reports and jobs start from; operational logs are left out.
PROFILED = tuple(name for name in SCHEMAS if name not in ("transfer_times", "shop_incidents", "cash_closing", "attendance"))


def table_profile(spark, source, tables: Sequence[str] = PROFILED, samples: bool = True) -> DataFrame:
    """Every column of every table: position, type, null count, and the
    table's row count (one aggregation per table).

    With ``samples`` the job also writes the first five rows of each table
    (ordered by its first column, see :func:`table_samples`) as a snapshot
    beside the profile, for a look at the contents."""
    t = load_tables(spark, source)
    if samples:
        from tillpoint.plans.maintenance import snapshot_for

        snapshot_for(spark, t, "table_samples").commit(table_samples(spark, t, tables))
    out = _union([profile(t.stored(name), name) for name in tables])
    return conform(
        out, "table_name STRING, ordinal INT, column_name STRING, data_type STRING, null_count BIGINT, row_count BIGINT"
    )


def table_samples(spark, source, tables: Sequence[str] = PROFILED, n: int = 5) -> DataFrame:
    """The first ``n`` rows of every table ordered by its first column, each
    row as JSON text, for a look at the contents beside the profile."""
    t = load_tables(spark, source)
    parts = []
    for name in tables:
        df = t.table(name)
        first = df.columns[0]
        head = df.orderBy(F.col(first).asc_nulls_last()).limit(n)
        parts.append(
            head.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*df.columns)).alias("row_json"))
        )
    return _union(parts)


def sale_id_collision_audit(spark, source) -> DataFrame:
    """Sale ids carried by current bills of two or more shops."""
    t = load_tables(spark, source)
    out = (
        bills_current(t)
        .groupBy("sale_id")
        .agg(
            F.count_distinct("shop_id").alias("shop_count"),
            F.count(F.lit(1)).alias("bill_count"),
            F.array_sort(F.collect_set("shop_id")).alias("shops"),
        )
        .where(F.col("shop_count") >= 2)
    )
    return conform(out, "sale_id BIGINT, shop_count BIGINT, bill_count BIGINT, shops ARRAY<BIGINT>")


def product_fanout_audit(spark, source) -> DataFrame:
    """Items listed more than once in the item report list, with the number
    of list rows, distinct codes and groups, and exact repeats."""
    t = load_tables(spark, source)
    per_row = t.barcodes.groupBy("product_item_id", "field_name", "product_code").agg(F.count(F.lit(1)).alias("n"))
    out = (
        per_row.groupBy("product_item_id")
        .agg(
            F.sum("n").alias("list_rows"),
            F.count_distinct("product_code").alias("codes"),
            F.count_distinct("field_name").alias("groups"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .where(F.col("list_rows") > 1)
        .withColumn("exact_repeats", F.col("list_rows") - F.col("distinct_rows"))
    )
    return conform(out, "product_item_id BIGINT, list_rows BIGINT, codes BIGINT, groups BIGINT, exact_repeats BIGINT")
