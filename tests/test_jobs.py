"""Batch jobs: refusals leave tables unchanged, reruns replace rather than
add, outputs come back from what was written. Rows are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

import pytest

from support import tables
from tillpoint.operators.merge import BatchRejected
from tillpoint.plans import config, insights, maintenance, quality
from tillpoint.sources.tables import Tables

T = dt.datetime(2026, 1, 10, 12)
BRANCHES = [dict(shop_id=1, branch_name="One", is_active=True, monthly_target=D("10.00")),
            dict(shop_id=2, branch_name="Two", is_active=False, monthly_target=None)]


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_add_branch_refuses_an_existing_shop(spark):
    t = tables(spark, branch_setup=BRANCHES)
    same = maintenance.add_branch_with_target(spark, t, shop_id=1, branch_name="Again")
    assert rows(same) == rows(t.branch_setup)
    added = maintenance.add_branch_with_target(spark, t, shop_id=42, branch_name="New", monthly_target=D("5.00"))
    assert (42, "New", True, D("5.00")) in rows(added) and len(rows(added)) == 3


def test_add_category_with_a_taken_name_adds_nothing(spark):
    sheet = [dict(target_id=7, kind="category", shop_id=1, category_id=3, category_name="SALES - PLATTERS",
                  monthly_target=D("1.00"), is_active=True)]
    t = tables(spark, branch_setup=BRANCHES, target_sheet=sheet)
    assert maintenance.add_category_with_targets(spark, t).count() == 0
    fresh = maintenance.add_category_with_targets(spark, t, name="SALES - TEAS", amount=D("9.00"))
    assert rows(fresh) == [(8, 1, 4, "SALES - TEAS", D("9.00"), "Sale", True)]


def test_insert_refuses_keys_that_exist_or_repeat(spark):
    sheet = [dict(target_id=1, kind="employee", shop_id=1, employee_id=5, monthly_target=D("1.00"), is_active=True),
             dict(target_id=4, kind="qr_roster", shop_id=1, employee_id=5, employee_name="A", is_active=True)]
    t = tables(spark, target_sheet=sheet)
    schema = "shop_id BIGINT, employee_id BIGINT, monthly_target DECIMAL(18,2)"
    taken = spark.createDataFrame([(1, 5, D("2.00"))], schema)
    with pytest.raises(BatchRejected):
        maintenance.insert_employee_targets(spark, t, taken)
    twice = spark.createDataFrame([(1, 6, D("2.00")), (1, 6, D("3.00"))], schema)
    with pytest.raises(BatchRejected):
        maintenance.insert_employee_targets(spark, t, twice)
    fresh = spark.createDataFrame([(2, 9, D("2.00")), (1, 6, D("3.00"))], schema)
    assert rows(maintenance.insert_employee_targets(spark, t, fresh)) == [
        (1, 1, 5, D("1.00"), True), (5, 1, 6, D("3.00"), True), (6, 2, 9, D("2.00"), True)]


def test_updates_touch_only_existing_keys(spark):
    sheet = [dict(target_id=1, kind="employee", shop_id=1, employee_id=5, monthly_target=D("1.00"), is_active=False)]
    t = tables(spark, target_sheet=sheet)
    changes = spark.createDataFrame([(1, 5, D("7.00")), (1, 99, D("9.00"))],
                                    "shop_id BIGINT, employee_id BIGINT, monthly_target DECIMAL(18,2)")
    assert rows(maintenance.update_targets_by_key(spark, t, changes)) == [(1, 1, 5, D("7.00"), False)]


def test_branch_upsert_commits_and_replays(spark):
    t = tables(spark, branch_setup=BRANCHES)
    batch = spark.createDataFrame([(2, "Two Renamed"), (3, "Three")], "shop_id BIGINT, shop_name STRING")
    once = maintenance.upsert_branches(spark, t, batch)
    assert rows(once) == [(1, "One", True, D("10.00")), (2, "Two Renamed", True, None), (3, "Three", True, None)]
    again = maintenance.upsert_branches(spark, t.with_frames(branch_setup=once), batch)
    assert rows(again) == rows(once)


def test_retiring_branches_clears_target_and_flag_together(spark):
    t = tables(spark, branch_setup=BRANCHES)
    assert rows(maintenance.deactivate_branch(spark, t, shop_ids=(1, 99))) == [
        (1, "One", False, None), (2, "Two", False, None)]


def test_commission_rerun_replaces_only_its_month(spark, scratch):
    def bill(i, when, comment):
        return dict(sale_id=i, shop_id=1, invoice_no=i, sale_date=when, synced_at=when, employee_id=3,
                    net_amount=D("100.00"), adjustment_comments=comment)
    bills = [bill(1, T, "AAA111 x"), bill(2, T, "none"), bill(3, dt.datetime(2026, 2, 3, 9), "AAA111 y")]
    orders = [dict(id=1, external_order_id="AAA111", payload="{}", created_at=T, is_processed=1)]
    t = tables(spark, bills=bills, app_orders=orders)
    path = f"{scratch}/payouts"
    jan = insights.monthly_commission_run(spark, t, month="2026-01", path=path)
    assert rows(jan) == [("2026-01", 1, 3, 1, D("100.00"), D("2.0000"))]
    insights.monthly_commission_run(spark, t, month="2026-02", path=path)
    insights.monthly_commission_run(spark, t, month="2026-01", path=path)
    all_months = rows(spark.read.parquet(path).select("month", "matched_bills"))
    assert all_months == [("2026-01", 1), ("2026-02", 1)]


def test_schema_diff_reports_a_missing_table(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    assert rows(quality.schema_diff(spark, t, table="no_such_table", expected=["a"])) == [
        ("no_such_table", None, "no table")]
    same = quality.schema_diff(spark, t, table="outlets", expected=["shop_id", "shop_name", "shop_code", "address"])
    assert same.count() == 0


def test_table_samples_are_the_first_rows_by_first_column(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = quality.table_samples(spark, folder, tables=("outlets",), n=5).collect()
    assert [r.row_json.split(",")[0] for r in got] == [f'{{"shop_id":{i}' for i in range(1, 6)]


def test_split_sheet_writes_one_partition_per_destination(spark, data_root):
    from tillpoint.plans.maintenance import snapshot_for

    folder = f"{data_root}/sf0.001"
    out = config.split_target_sheet(spark, folder)
    written = snapshot_for(spark, Tables(spark, folder), "config_sheet").read()
    kinds = {r.destination for r in written.select("destination").distinct().collect()}
    assert kinds <= {"category_targets", "employee_targets", "customer_product_targets", "qr_roster", "quarantine"}
    rejected = out.where("NOT accepted").count()
    assert written.where("destination = 'quarantine'").count() == rejected


def test_app_order_ingest_flags_first_arrivals_and_payloads(spark):
    from tillpoint.plans.ingest import flag_app_orders

    # made-up orders: one id arrives twice, one payload is cut short
    orders = [dict(id=1, external_order_id="AB12CD", payload='{"items": [1]}', created_at=T, is_processed=1),
              dict(id=2, external_order_id="AB12CD", payload='{"items": [1]}', created_at=T, is_processed=0),
              dict(id=3, external_order_id="AB12CD", payload="{}", created_at=T - dt.timedelta(hours=1), is_processed=1),
              dict(id=4, external_order_id="ab12cd", payload='{"items": [', created_at=T, is_processed=0)]
    got = {r.id: (r.first_of_ref, r.payload_ok) for r in flag_app_orders(tables(spark, app_orders=orders).app_orders).collect()}
    assert got == {1: (False, True), 2: (False, True), 3: (True, True), 4: (True, False)}


def test_tables_register_as_sql_views(spark, data_root):
    views = Tables(spark, f"{data_root}/sf0.001").register_views(["outlets"], prefix="t_")
    assert views == ["t_outlets"]
    assert spark.sql("SELECT count(*) AS n FROM t_outlets").collect()[0].n == 40


def test_table_profile_writes_its_samples(spark, data_root):
    from tillpoint.plans.maintenance import snapshot_for

    folder = f"{data_root}/sf0.001"
    profile = quality.table_profile(spark, folder)
    assert profile.where("table_name = 'bills' AND column_name = 'sale_date'").collect()[0].data_type == "timestamp_ntz"
    samples = snapshot_for(spark, Tables(spark, folder), "table_samples").read()
    per_table = {r.table_name: r["count"] for r in samples.groupBy("table_name").count().collect()}
    assert len(per_table) == 12 and all(n == 5 for n in per_table.values())
