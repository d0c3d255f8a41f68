"""Physical plan properties: no Python in the hot path, no cartesian
products, partial aggregation, pushed-down filters and pruned columns."""

import contextlib
import io
from decimal import Decimal as D

import pytest

from support import frame
from tillpoint.operators.allocation import allocate
from tillpoint.plans import channel, insights, inventory, products, quality, reconcile, sales, targets
from tillpoint.sources.tables import Tables

LAZY_REPORTS = [
    sales.branch_summary, sales.shop_totals, sales.order_taker_sales, sales.order_type_mix, sales.daily_sales,
    sales.monthly_trend, sales.shift_sales_profile, inventory.stock_valuation_by_shop, sales.sales_by_employee, sales.sales_by_shop, sales.sales_by_customer, sales.voided_sales,
    products.product_allocation_by_shop, products.top10_products, products.overview_product_leaderboard,
    products.gross_sales_by_product, products.product_performance, products.customer_product_sales,
    products.line_allocation, channel.qr_sales_by_employee, channel.employee_channel_split,
    channel.employee_channel_kpis, channel.qr_share_by_branch, targets.branch_target_progress,
    targets.category_target_bonus, targets.order_taker_targets, targets.customer_product_target_progress,
    targets.roster_qr_commission, targets.employee_rollup_report, targets.overview_branch_sales,
    targets.overview_employee_leaderboard, targets.overview_category_leaderboard, inventory.stock_levels,
    inventory.low_stock_alerts, inventory.latest_stock_moves, inventory.transfer_preview,
    inventory.transfer_discrepancies, inventory.stock_cover_days, reconcile.recon_master,
    reconcile.recon_master_matched_first, reconcile.recon_counts, reconcile.recon_employee_summary,
    reconcile.recon_commission, reconcile.unmatched_app_orders, reconcile.external_id_duplicate_audit,
    reconcile.branch_scorecard, quality.key_violations, quality.orphan_references, quality.null_violations,
    quality.table_profile, quality.sale_id_collision_audit, quality.product_fanout_audit,
    insights.late_sync_report, insights.approx_distinct_customers, insights.approx_bill_value_quantiles,
    insights.target_suggestion_forecast,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize("report", LAZY_REPORTS, ids=lambda f: f.__name__)
def test_no_python_and_no_pair_products(spark, data_root, report):
    text = plan(report(spark, f"{data_root}/sf0.001"))
    assert not [n for n in PYTHON_NODES if n in text]
    assert not [n for n in PAIR_NODES if n in text]


def test_current_bill_selection_limits_before_the_shuffle(spark, data_root):
    text = plan(sales.shop_totals(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "PushedFilters: [In(shop_id" in text


def test_curated_bills_push_the_window_into_the_scan(spark, data_root):
    folder = f"{data_root}/sf0.001"
    curated = Tables(spark, folder, bills_are_current=True)
    text = plan(sales.branch_summary(spark, curated))
    scan = text[text.index("bills.parquet"):]
    assert "GreaterThanOrEqual(sale_date" in scan and "LessThanOrEqual(sale_date" in scan
    assert "Window" not in text
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema") and "sale_id" in line][0]
    assert "adjustment_comments" not in read_schema and "gross_amount" not in read_schema


def test_aggregations_are_partial_before_the_exchange(spark, data_root):
    text = plan(sales.sales_by_customer(spark, f"{data_root}/sf0.001"))
    assert "partial_sum" in text and "partial_count" in text


def test_reports_on_the_curated_bill_table_prune_months_and_agree(spark, data_root):
    from tillpoint.plans.ingest import curated_tables, ingest_bills

    folder = f"{data_root}/sf0.001"
    ingest_bills(spark, folder)
    curated = curated_tables(spark, folder)
    text = plan(sales.branch_summary(spark, curated))
    assert "PartitionFilters: [isnotnull(sale_month" in text and "Window" not in text
    for report in (sales.branch_summary, sales.order_taker_sales, products.product_allocation_by_shop,
                   reconcile.recon_counts, reconcile.branch_scorecard):
        raw = sorted(map(tuple, report(spark, folder).collect()))
        assert sorted(map(tuple, report(spark, curated).collect())) == raw


def test_allocation_finds_repeated_lines_without_hash_tables(spark):
    line = dict(sale_id=1, shop_id=1, qty=D("1.00"), unit_price=D("3.00"))
    lines = [line | {"sale_line_item_id": 1}] * 2 + [line | {"sale_line_item_id": 2}, line | {"sale_line_item_id": 3, "unit_price": None}]
    bills = frame(spark, "bills", [dict(sale_id=1, shop_id=1, invoice_no=7, net_amount=D("5.00"))])
    out = allocate(bills, frame(spark, "bill_lines", lines), ["sale_id", "shop_id"])
    assert "Aggregate" not in plan(out)
    assert sorted(tuple(r) for r in out.select("sale_line_item_id", "allocated_net").collect()) == [(1, 2.5), (2, 2.5), (3, None)]
