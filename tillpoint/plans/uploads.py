"""Target sheets that people upload, with labels and formatted amounts instead of ids and numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.labels import amount_from_text, names_in_label
from tillpoint.operators.shape import conform
from tillpoint.sources.parts import PartedTables
from tillpoint.sources.tables import load_tables

UPLOAD = "target_id BIGINT, label STRING, employee_id BIGINT, shop_id BIGINT, amount DECIMAL(18,2), accepted BOOLEAN"


def unique_names(rows: DataFrame, name: str, ident: str) -> DataFrame:
    """``name`` and ``ident`` of the names that exactly one row has."""
    return rows.where(F.col(name).isNotNull()).groupBy(name).agg(
        F.min(ident).alias(ident), F.count("*").alias("_n")).where("_n = 1").drop("_n")


def read_upload(spark, source, upload: DataFrame) -> DataFrame:
    """The lines of ``upload`` (``target_id``, ``label``, ``amount_text``) with the ids that the label's names
    stand for, the amount, and ``reason``, which is null for lines that can be used.

    Names must match exactly and belong to one employee and one branch. A text that is no number gives 0.
    """
    t = load_tables(spark, source)
    employees = unique_names(t.staff, "field_name", "shop_employee_id").toDF("employee", "employee_id")
    branches = unique_names(t.branch_setup, "branch_name", "shop_id").toDF("branch", "shop_id")
    lines = upload.select("*", *names_in_label("label", "employee", "branch"), amount_from_text("amount_text").alias("number"))
    lines = lines.join(employees, "employee", "left").join(branches, "branch", "left")
    reason = (F.when(F.col("employee_id").isNull(), "unknown or ambiguous employee")
              .when(F.col("shop_id").isNull(), "unknown or ambiguous branch").when(F.col("number").isNull(), "no amount"))
    return lines.withColumn("amount", F.coalesce("number", F.lit(0))).withColumn("reason", reason)


def import_target_upload(spark, source, upload: DataFrame, root: str) -> DataFrame:
    """Reads an uploaded sheet of employee targets and returns every line with what it was read as.

    Accepted targets and rejected lines, with their reason, replace those of the last upload under ``root`` in one
    commit, so that a stopped import shows neither.
    """
    store, lines = PartedTables(spark, root), read_upload(spark, source, upload).withColumn("part", F.lit("all"))
    lines = lines.withColumn("accepted", F.col("reason").isNull())
    accepted = store.stage("targets", lines.where("accepted"), UPLOAD)
    rejected = store.stage("rejected", lines.where("not accepted"), f"{UPLOAD}, amount_text STRING, reason STRING")
    store.commit(accepted, rejected)
    return conform(accepted.rows, UPLOAD).union(conform(rejected.rows, UPLOAD))
