"""Batch upkeep of the configuration tables: upserts, inserts, updates,
deletes and soft deletes, each committed as one new snapshot version.

Every job reads the current table, builds the batch the job describes,
applies the change as a DataFrame transform, checks keys with Spark
aggregations, writes the result as the next version of a snapshot table in
the shared work folder, and returns the committed rows read back from it.
Replaying a job on its own output gives the same table (merges set values,
they do not add to them).
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators.merge import (
    BatchRejected,
    delete_by_key,
    require_absent,
    require_unique,
    update_by_key,
    upsert,
    with_new_ids,
)
from tillpoint.operators.shape import conform
from tillpoint.plans.common import kind_rows
from tillpoint.session import work_root
from tillpoint.sources.snapshots import SnapshotTable
from tillpoint.sources.tables import Tables, load_tables

BRANCHES = "shop_id BIGINT, branch_name STRING, is_active BOOLEAN, monthly_target DECIMAL(18,2)"
CATEGORY_TARGETS = "target_id BIGINT, shop_id BIGINT, category_id BIGINT, monthly_target DECIMAL(18,2), is_active BOOLEAN"
EMPLOYEE_TARGETS = "target_id BIGINT, shop_id BIGINT, employee_id BIGINT, monthly_target DECIMAL(18,2), is_active BOOLEAN"


def snapshot_for(spark: SparkSession, t: Tables, table: str) -> SnapshotTable:
    """The snapshot table a job writes, under the shared work folder, keyed by
    the data set it was derived from."""
    origin = t.folder or "frames"
    digest = hashlib.sha1(origin.encode()).hexdigest()[:12]
    return SnapshotTable(spark, f"{work_root(spark)}/tillpoint/tables/{digest}/{table}")


def commit(spark: SparkSession, t: Tables, table: str, df: DataFrame, ddl: str) -> DataFrame:
    """Write ``df`` as the next version of the job's snapshot table and return the committed rows."""
    snap = snapshot_for(spark, t, table)
    version = snap.commit(conform(df, ddl))
    return conform(snap.read(version), ddl)


def merge_branches(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Branch upsert on shop_id: a known shop takes the batch name and is
    reactivated (target kept); a new shop is inserted active without target."""
    require_unique(batch, ["shop_id"], "branch batch")
    return upsert(
        existing.select("shop_id", "branch_name", "is_active", "monthly_target"),
        batch.select("shop_id", F.col("shop_name").alias("branch_name")),
        ["shop_id"],
        on_match={"branch_name": F.col("b_branch_name"), "is_active": F.lit(True)},
        on_insert={
            "shop_id": F.col("b_shop_id"),
            "branch_name": F.col("b_branch_name"),
            "is_active": F.lit(True),
            "monthly_target": F.lit(None).cast("decimal(18,2)"),
        },
    )


def upsert_branches(spark, source, batch: DataFrame) -> DataFrame:
    """Merge a batch of (shop_id, shop_name) into the branch table and commit
    it: known shops take the batch name and are reactivated (their target is
    kept), new shops are inserted active without a target. A batch that
    repeats a shop id is refused and nothing is written."""
    t = load_tables(spark, source)
    return commit(spark, t, "branch_setup", merge_branches(t.branch_setup, batch), BRANCHES)


def _next_id_after(t: Tables, col: str = "target_id"):
    """Scalar subquery: the largest id in the whole target sheet (0 if empty)."""
    return t.target_sheet.select(F.coalesce(F.max(col), F.lit(0))).scalar()


def merge_targets(existing: DataFrame, batch: DataFrame, key: Sequence[str], max_id) -> DataFrame:
    """Target upsert on ``key``: matching rows (all of them when a key repeats)
    take the batch monthly_target and keep their activity; new keys are
    inserted active with fresh target ids after ``max_id`` in key order."""
    require_unique(batch, key, "target batch")
    key = list(key)
    cols = ["target_id", *key, "monthly_target", "is_active"]
    current = existing.select(*cols)
    b = batch.select(*key, "monthly_target")
    updated = update_by_key(current, b, key, ["monthly_target"])
    fresh = b.join(current.select(*key), key, "left_anti")
    fresh = with_new_ids(fresh, max_id, [F.col(k).asc() for k in key], "target_id")
    return updated.unionByName(fresh.withColumn("is_active", F.lit(True)).select(*cols))


def upsert_category_targets(spark, source, batch: DataFrame) -> DataFrame:
    """Merge a batch of (shop_id, category_id, monthly_target) into the
    category targets and commit: every existing target of a batch key (all
    copies when a key repeats) takes the batch amount; new keys are inserted
    active with ids after the largest target id, in shop order. A batch that
    repeats a key is refused."""
    t = load_tables(spark, source)
    merged = merge_targets(kind_rows(t, "category"), batch, ["shop_id", "category_id"], _next_id_after(t))
    return commit(spark, t, "category_targets", merged, CATEGORY_TARGETS)


def upsert_employee_targets(spark, source, batch: DataFrame) -> DataFrame:
    """Merge a batch of (shop_id, employee_id, monthly_target) into the
    employee targets and commit: matching targets take the batch amount and
    keep their activity; new keys are inserted active with fresh ids in
    (shop, employee) order."""
    t = load_tables(spark, source)
    merged = merge_targets(kind_rows(t, "employee"), batch, ["shop_id", "employee_id"], _next_id_after(t))
    return commit(spark, t, "employee_targets", merged, EMPLOYEE_TARGETS)


def _employee_targets(t: Tables) -> DataFrame:
    return kind_rows(t, "employee").select("target_id", "shop_id", "employee_id", "monthly_target", "is_active")


def insert_employee_targets(spark, source, batch: DataFrame) -> DataFrame:
    """Insert a batch of new (shop_id, employee_id, monthly_target) targets
    with fresh ids in key order, after checking that no batch key repeats or
    already exists; a failed check raises and nothing is written."""
    t = load_tables(spark, source)
    existing = _employee_targets(t)
    key = ["shop_id", "employee_id"]
    batch = batch.select(*key, "monthly_target")
    require_unique(batch, key, "insert batch")
    require_absent(batch, existing, key, "insert batch")
    added = with_new_ids(batch, _next_id_after(t), [F.col(k).asc() for k in key], "target_id").withColumn(
        "is_active", F.lit(True)
    )
    return commit(spark, t, "employee_targets", existing.unionByName(added.select(*existing.columns)),
                  EMPLOYEE_TARGETS)


def update_targets_by_key(spark, source, changes: DataFrame) -> DataFrame:
    """Apply (shop_id, employee_id, monthly_target) changes to the employee
    targets with those keys and commit; keys without a target change
    nothing, nothing is inserted or deleted. A batch naming one key twice is
    refused."""
    t = load_tables(spark, source)
    key = ["shop_id", "employee_id"]
    changes = changes.select(*key, "monthly_target").distinct()
    require_unique(changes, key, "update batch")
    updated = update_by_key(_employee_targets(t), changes, key, ["monthly_target"])
    return commit(spark, t, "employee_targets", updated, EMPLOYEE_TARGETS)


def delete_targets_by_key(spark, source) -> DataFrame:
    """Delete employee targets whose employee is missing, or unknown to staff. A target without a shop has no
    key, so it stays if it names an employee."""
    t = load_tables(spark, source)
    existing = _employee_targets(t)
    staff_ids = t.staff.select(F.col("shop_employee_id").alias("employee_id"))
    named = existing.where(F.col("employee_id").isNotNull())
    gone = named.where(F.col("shop_id").isNotNull()).join(staff_ids, "employee_id", "left_anti")
    kept = delete_by_key(named, gone, ["shop_id", "employee_id"])
    return commit(spark, t, "employee_targets", kept, EMPLOYEE_TARGETS)


def retire_branches(branches: DataFrame, shop_ids: Sequence[int]) -> DataFrame:
    """Drop the monthly target and clear the active flag of ``shop_ids`` in one
    transform (so one commit carries both changes)."""
    hit = F.col("shop_id").isin(list(shop_ids))
    return branches.select(
        "shop_id",
        "branch_name",
        F.when(hit, F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
        F.when(hit, F.lit(None).cast("decimal(18,2)")).otherwise(F.col("monthly_target")).alias("monthly_target"),
    )


def deactivate_branch(spark, source, shop_ids: Sequence[int] = (9, 21)) -> DataFrame:
    """Retire branches: target removed and branch soft-deleted, one commit."""
    t = load_tables(spark, source)
    return commit(spark, t, "branch_setup", retire_branches(t.branch_setup, shop_ids), BRANCHES)


NEW_CATEGORY = ("SALES - PLATTERS", Decimal("250000.00"))
TARGET_SHEET_CATEGORY = (
    "target_id BIGINT, shop_id BIGINT, category_id BIGINT, category_name STRING, monthly_target DECIMAL(18,2), "
    "target_type STRING, is_active BOOLEAN"
)


def add_category_with_targets(spark, source, name: str = NEW_CATEGORY[0], amount: Decimal = NEW_CATEGORY[1]) -> DataFrame:
    """Create a category with a fresh id and a target for every active branch,
    written with the existing category rows in one commit. A name already in
    use adds nothing (the result is empty)."""
    t = load_tables(spark, source)
    categories = kind_rows(t, "category")
    taken = categories.where(F.col("category_name") == F.lit(name))
    new_id = t.target_sheet.select(F.coalesce(F.max("category_id"), F.lit(0)) + 1).scalar()
    added = t.branch_setup.where(F.col("is_active")).select("shop_id").where(~taken.exists())
    added = with_new_ids(added, _next_id_after(t), [F.col("shop_id").asc()], "target_id").select(
        "target_id",
        "shop_id",
        new_id.cast("bigint").alias("category_id"),
        F.lit(name).alias("category_name"),
        F.lit(amount).cast("decimal(18,2)").alias("monthly_target"),
        F.lit("Sale").alias("target_type"),
        F.lit(True).alias("is_active"),
    )
    table = conform(categories, TARGET_SHEET_CATEGORY).unionByName(conform(added, TARGET_SHEET_CATEGORY))
    committed = commit(spark, t, "category_sheet", table, TARGET_SHEET_CATEGORY)
    ids = added.select("target_id")
    return committed.join(ids, "target_id", "left_semi")


def add_branch_with_target(spark, source, shop_id: int = 42, branch_name: str = "Lakeside Two",
                           monthly_target: Decimal = Decimal("5000000.00")) -> DataFrame:
    """Register a branch with its target in one commit; an existing shop id is
    refused and the table stays as it was."""
    t = load_tables(spark, source)
    branches = conform(t.branch_setup, BRANCHES)
    new = spark.createDataFrame([(shop_id, branch_name, True, monthly_target)], BRANCHES)
    exists = branches.where(F.col("shop_id") == F.lit(shop_id))
    table = branches.unionByName(new.where(~exists.exists()))
    return commit(spark, t, "branch_setup", table, BRANCHES)


def delete_category_cascade(spark, source, category_id: int = 12) -> DataFrame:
    """Remove a category and every branch target using it, in one commit."""
    t = load_tables(spark, source)
    ddl = "target_id BIGINT, shop_id BIGINT, category_id BIGINT, category_name STRING, monthly_target DECIMAL(18,2)"
    kept = kind_rows(t, "category").where(~F.col("category_id").eqNullSafe(F.lit(category_id)))
    return conform(commit(spark, t, "category_sheet", kept, TARGET_SHEET_CATEGORY), ddl)


__all__ = [
    "BatchRejected",
    "upsert_branches",
    "upsert_category_targets",
    "upsert_employee_targets",
    "insert_employee_targets",
    "update_targets_by_key",
    "delete_targets_by_key",
    "deactivate_branch",
    "add_category_with_targets",
    "add_branch_with_target",
    "delete_category_cascade",
    "merge_branches",
    "merge_targets",
    "retire_branches",
]
