"""Configuration sheet jobs and listings: validation and split of the target
sheet, target and branch listings, shop employees, canonical names, and the
report export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.names import canonical_category
from tillpoint.operators.shape import conform
from tillpoint.plans.common import kind_rows
from tillpoint.plans.maintenance import snapshot_for
from tillpoint.plans.sales import branch_summary
from tillpoint.session import work_root
from tillpoint.sources.delimited import read_csv_text, write_csv
from tillpoint.sources.tables import load_tables

# Destination table, required fields and key of each kind of sheet row.
SHEET_KINDS = {
    "category": ("category_targets", ["shop_id", "category_id", "monthly_target"], ["shop_id", "category_id"]),
    "employee": ("employee_targets", ["shop_id", "employee_id", "monthly_target"], ["shop_id", "employee_id"]),
    "customer_product": (
        "customer_product_targets",
        ["customer_name", "product_name", "monthly_target"],
        ["customer_name", "product_name"],
    ),
    "qr_roster": ("qr_roster", ["shop_id", "employee_id", "employee_name"], ["shop_id", "employee_id"]),
}


def validate_sheet(sheet: DataFrame, branches: DataFrame) -> DataFrame:
    """Sheet rows with ``config_table`` and ``reason`` (null when accepted).

    Checks in order: a required field of the row's kind is null; the shop is
    not a configured branch; another surviving row of the kind has the same
    key and a larger target id (the latest row of a key wins).
    """
    dest = F.lit(None).cast("string")
    missing = F.lit(False)
    for kind, (table, required, _) in SHEET_KINDS.items():
        is_kind = F.col("kind") == F.lit(kind)
        dest = F.when(is_kind, F.lit(table)).otherwise(dest)
        any_null = F.lit(False)
        for c in required:
            any_null = any_null | F.col(c).isNull()
        missing = F.when(is_kind, any_null).otherwise(missing)
    known = branches.select(F.col("shop_id").alias("b_shop"), F.lit(True).alias("known_branch")).distinct()
    rows = (
        sheet.withColumn("config_table", dest)
        .join(known, F.col("shop_id") == F.col("b_shop"), "left")
        .withColumn(
            "reason",
            F.when(F.col("config_table").isNull(), F.lit("unknown kind"))
            .when(missing, F.lit("missing field"))
            .when(F.col("shop_id").isNotNull() & F.col("known_branch").isNull(), F.lit("unknown branch")),
        )
        .drop("b_shop", "known_branch")
    )
    # Latest surviving row per key and kind; keys are non-null once the
    # required-field check has passed.
    latest = None
    for kind, (_, _, key) in SHEET_KINDS.items():
        k = (
            rows.where((F.col("kind") == kind) & F.col("reason").isNull())
            .groupBy("kind", *key)
            .agg(F.max("target_id").alias("latest_id"))
            .select("kind", F.col("latest_id"))
        )
        latest = k if latest is None else latest.unionByName(k)
    flagged = rows.join(latest.withColumn("is_latest", F.lit(True)).drop("kind"),
                        F.col("target_id") == F.col("latest_id"), "left")
    return flagged.withColumn(
        "reason",
        F.when(F.col("reason").isNull() & F.col("is_latest").isNull(), F.lit("duplicate key")).otherwise(F.col("reason")),
    ).drop("latest_id", "is_latest").withColumn("accepted", F.col("reason").isNull())


def split_target_sheet(spark, source) -> DataFrame:
    """Validate the configuration sheet and write it as one table per kind plus
    a quarantine of rejected rows (one partitioned write, so one commit), and
    the branch table beside it. Returns the per-row outcome read back."""
    t = load_tables(spark, source)
    checked = validate_sheet(t.target_sheet, t.branch_setup)
    destination = F.when(F.col("accepted"), F.col("config_table")).otherwise(F.lit("quarantine"))
    sheet = snapshot_for(spark, t, "config_sheet")
    sheet.partition_by = ["destination"]
    version = sheet.commit(checked.withColumn("destination", destination))
    snapshot_for(spark, t, "branches").commit(t.branch_setup)
    out = sheet.read(version)
    return conform(out, "target_id BIGINT, config_table STRING, accepted BOOLEAN, reason STRING")


def target_listing(spark, source) -> DataFrame:
    """Category and employee targets of configured branches with branch names."""
    t = load_tables(spark, source)
    rows = t.target_sheet.where(F.col("kind").isin("category", "employee"))
    branches = t.branch_setup.select("shop_id", "branch_name")
    is_cat = F.col("kind") == "category"
    out = rows.join(branches, "shop_id").select(
        "target_id",
        "kind",
        "branch_name",
        F.when(is_cat, F.col("category_id")).alias("category_id"),
        F.when(is_cat, F.col("category_name")).alias("category_name"),
        F.when(~is_cat, F.col("employee_id")).alias("employee_id"),
        "monthly_target",
    )
    return conform(
        out,
        "target_id BIGINT, kind STRING, branch_name STRING, category_id BIGINT, category_name STRING, "
        "employee_id BIGINT, monthly_target DECIMAL(18,2)",
    )


def active_branches(spark, source) -> DataFrame:
    """Active branches with their monthly target (0 when none)."""
    t = load_tables(spark, source)
    out = t.branch_setup.where(F.col("is_active")).select(
        "shop_id", "branch_name", F.coalesce("monthly_target", F.lit(0).cast("decimal(18,2)")).alias("monthly_target")
    )
    return conform(out, "shop_id BIGINT, branch_name STRING, monthly_target DECIMAL(18,2)")


def target_categories(spark, source) -> DataFrame:
    """Active target categories, as offered when targets are set."""
    t = load_tables(spark, source)
    out = t.target_sheet.where("kind = 'category' and is_active and category_id is not null").select(
        "category_id", "category_name").distinct()
    return conform(out, "category_id BIGINT, category_name STRING")


def shop_employees(spark, source, shop_id: int = 2) -> DataFrame:
    """Employees of one shop as offered for target setting."""
    t = load_tables(spark, source)
    out = t.staff.where(F.col("shop_id") == F.lit(shop_id)).select("shop_employee_id", "field_name")
    return conform(out, "shop_employee_id BIGINT, field_name STRING")


def canonical_category_names(spark, source) -> DataFrame:
    """The canonical form of every report group and target category name."""
    t = load_tables(spark, source)
    groups = t.barcodes.select(F.lit("barcode").alias("source"), F.col("field_name").alias("raw_name"))
    cats = kind_rows(t, "category").select(F.lit("category").alias("source"), F.col("category_name").alias("raw_name"))
    names = groups.unionByName(cats).where(F.col("raw_name").isNotNull()).distinct()
    out = names.withColumn("canonical", canonical_category("raw_name"))
    return conform(out, "source STRING, raw_name STRING, canonical STRING")


def report_csv_export(spark, source, path: str | None = None) -> DataFrame:
    """Export the branch summary as CSV part files and read it back as text."""
    t = load_tables(spark, source)
    report = branch_summary(spark, t)
    path = path or f"{work_root(spark)}/tillpoint/exports/branch_summary/{uuid.uuid4().hex}"
    write_csv(report, path)
    return read_csv_text(spark, path, report.columns)
