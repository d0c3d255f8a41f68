"""Report semantics on small hand-made rows: exclusion lists and nulls, the
date window, current versions, allocation, name matching, rounding, targets
and reconciliation. All names and amounts are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

import pytest

from support import tables
from tillpoint.operators.current import current_bills
from tillpoint.params import ReportParams
from tillpoint.plans import channel, products, reconcile, sales, targets

T = dt.datetime


def bill(sale_id, shop_id=2, net="100.00", when=T(2026, 1, 10, 12), **kw):
    row = dict(sale_id=sale_id, shop_id=shop_id, invoice_no=sale_id * 10, sale_date=when,
               net_amount=None if net is None else D(net), gross_amount=None if net is None else D(net),
               cust_name="Dine In", synced_at=when + dt.timedelta(minutes=5))
    row.update(kw)
    return row


OUTLETS = [dict(shop_id=2, shop_name="North", shop_code="N"), dict(shop_id=3, shop_name="South", shop_code="S"),
           dict(shop_id=4, shop_name="Closed", shop_code="C")]


def collect(df, key):
    return {r[key]: r for r in df.collect()}


def test_filtered_mode_drops_null_and_blocked_names_and_blocked_comments(spark):
    t = tables(spark, outlets=OUTLETS, bills=[
        bill(1), bill(2, cust_name=None), bill(3, cust_name="Manager Meal 100%"),
        bill(4, additional_comments="Mistake"), bill(5, additional_comments=None),
        bill(6, shop_id=3, cust_name=None),
    ])
    f = collect(sales.branch_summary(spark, t), "shop_id")
    assert set(f) == {2}
    assert f[2]["total_sales"] == 2 and f[2]["total_net"] == D("200.00")
    u = collect(sales.branch_summary(spark, t, mode="Unfiltered"), "shop_id")
    assert set(u) == {2, 3, 4}
    assert u[2]["total_sales"] == 5 and u[3]["total_sales"] == 1
    assert u[4]["total_sales"] == 0 and u[4]["total_net"] == D("0.00")


def test_window_reads_dates_as_midnight(spark):
    t = tables(spark, outlets=OUTLETS, bills=[
        bill(1, when=T(2026, 1, 31, 0, 0)), bill(2, when=T(2026, 1, 31, 23, 0)), bill(3, when=T(2025, 12, 31, 23, 59)),
        bill(4, when=T(2026, 1, 1, 0, 0)),
    ])
    assert collect(sales.shop_totals(spark, t), "shop_id")[2]["total_sales"] == D("200.00")
    whole_day = sales.shop_totals(spark, t, params=ReportParams(end_inclusive_day=True))
    assert collect(whole_day, "shop_id")[2]["total_sales"] == D("300.00")


def test_start_after_end_is_refused_before_planning(spark):
    with pytest.raises(ValueError):
        sales.branch_summary(spark, tables(spark), start="2026-02-01", end="2026-01-01")


def test_current_version_rules(spark):
    t0 = T(2026, 1, 10, 12)
    rows = [
        bill(1, net="10.00"), bill(1, net="10.00"),
        bill(2, net="10.00"), bill(2, net="99.00", synced_at=t0 + dt.timedelta(days=3)),
        bill(3, net="10.00"), bill(3, net="20.00"), bill(3, net=None),
    ]
    t = tables(spark, outlets=OUTLETS, bills=rows)
    got = collect(current_bills(t.bills), "sale_id")
    assert got[1]["net_amount"] == D("10.00")
    assert got[2]["net_amount"] == D("99.00")
    assert got[3]["net_amount"] == D("20.00")
    assert len(got) == 3


def test_order_takers_unknown_and_nameless_staff(spark):
    staff = [dict(shop_employee_id=7, shop_id=2, field_name="Ana Test", employee_type_id=1),
             dict(shop_employee_id=8, shop_id=2, field_name=None, employee_type_id=1)]
    t = tables(spark, outlets=OUTLETS, staff=staff,
               bills=[bill(1, employee_id=7), bill(2, employee_id=8), bill(3, employee_id=999), bill(4)])
    got = {(r.employee_id, r.employee_name): r.total_sale for r in sales.order_taker_sales(spark, t).collect()}
    assert got == {(7, "Ana Test"): D("100.00"), (8, "Online/Unassigned"): D("100.00"),
                   (0, "Online/Unassigned"): D("200.00")}


def test_allocation_splits_net_by_line_value_and_skips_zero_totals(spark):
    lines = [
        dict(sale_line_item_id=1, shop_id=2, sale_id=1, unit_price=D("30.00"), qty=D("1.00"), product_item_id=1, product_code="A"),
        dict(sale_line_item_id=2, shop_id=2, sale_id=1, unit_price=D("10.00"), qty=D("1.00"), product_item_id=2, product_code="B"),
        dict(sale_line_item_id=2, shop_id=2, sale_id=1, unit_price=D("10.00"), qty=D("1.00"), product_item_id=2, product_code="B"),
        dict(sale_line_item_id=3, shop_id=2, sale_id=2, unit_price=D("0.00"), qty=D("1.00"), product_item_id=1, product_code="A"),
    ]
    codes = [dict(product_item_id=1, field_name="Grill", product_code="A"),
             dict(product_item_id=2, field_name="Drinks", product_code="B"),
             dict(product_item_id=2, field_name="Drinks", product_code="B")]
    t = tables(spark, outlets=OUTLETS, bill_lines=lines, barcodes=codes,
               bills=[bill(1, net="80.00"), bill(2, net="50.00")])
    got = collect(products.product_allocation_by_shop(spark, t), "field_name")
    assert got["Grill"]["allocated_net"] == pytest.approx(60.0)
    # the repeated list row counts twice; the repeated line counts once
    assert got["Drinks"]["allocated_net"] == pytest.approx(40.0)
    assert got["Drinks"]["total_qty"] == D("2.00")
    per_line = products.line_allocation(spark, t).collect()
    assert sum(r.allocated_net for r in per_line if r.sale_id == 1) == pytest.approx(80.0)
    assert [r.allocated_net for r in per_line if r.sale_id == 2] == [None]


def test_shared_sale_id_joins_lines_across_shops(spark):
    lines = [dict(sale_line_item_id=1, shop_id=2, sale_id=5, unit_price=D("10.00"), qty=D("1.00"),
                  product_item_id=1, product_code="A")]
    codes = [dict(product_item_id=1, field_name="Grill", product_code="A")]
    t = tables(spark, outlets=OUTLETS, bill_lines=lines, barcodes=codes,
               bills=[bill(5, shop_id=2, net="10.00"), bill(5, shop_id=3, net="20.00", invoice_no=7)])
    got = {r.shop_id: r.allocated_net for r in products.product_allocation_by_shop(spark, t).collect()}
    assert got == {2: pytest.approx(10.0), 3: pytest.approx(20.0)}
    by_key = products.line_allocation(spark, t).collect()
    assert [(r.shop_id, r.allocated_net) for r in by_key] == [(2, pytest.approx(10.0))]


def test_equal_bill_amounts_count_once_in_sale_amount(spark):
    defs = [dict(product_id=1, item_name="Fresh Test Meat")]
    pmap = [dict(product_item_id=11, product_id=1)]
    lines = [dict(sale_line_item_id=i, shop_id=2, sale_id=i, unit_price=D("5.00"), qty=D("2.00"), product_item_id=11)
             for i in (1, 2)]
    t = tables(spark, outlets=OUTLETS, product_defs=defs, product_map=pmap, bill_lines=lines,
               bills=[bill(1, net="70.00", cust_name="Hill Canteen"), bill(2, net="70.00", cust_name="Hill Canteen")])
    (row,) = products.customer_product_sales(spark, t).collect()
    assert row.total_sale_amount == D("70.00") and row.number_of_sales == 2
    assert row.total_qty == D("4.00") and row.total_revenue == D("20.0000")


def test_channel_shares_round_half_to_even(spark):
    rows = [bill(i, cust_name="Takeaway") for i in range(1, 50)]
    rows += [bill(i, cust_name="Dine In") for i in range(50, 401)]
    got = collect(sales.order_type_mix(spark, tables(spark, outlets=OUTLETS, bills=rows)), "order_type")
    assert got["Takeaway"]["orders_pct"] == 12.2  # 49 / 400 = 12.25
    assert got["Dine In"]["orders_pct"] == 87.8  # 87.75


def test_channel_kpis_truncate_each_employee_toward_zero(spark):
    staff = [dict(shop_employee_id=7, shop_id=2, field_name="A"), dict(shop_employee_id=8, shop_id=2, field_name="B")]
    rows = [bill(1, employee_id=7, net="10.99", external_ref_type="QR Order"), bill(2, employee_id=8, net="-0.50"),
            bill(3, net="1000.00")]
    (k,) = channel.employee_channel_kpis(spark, tables(spark, outlets=OUTLETS, staff=staff, bills=rows)).collect()
    assert (k.total_sales, k.total_qr_sales, k.total_normal_sales) == (10, 10, 0)


def test_reconciliation_pairs_every_app_order_of_a_reference(spark):
    orders = [dict(id=1, external_order_id="AB12CD", payload="{}", created_at=T(2026, 1, 1), is_processed=1),
              dict(id=2, external_order_id="AB12CD", payload="{}", created_at=T(2026, 1, 2), is_processed=1),
              dict(id=3, external_order_id="ZZ", payload="{}", created_at=T(2026, 1, 2), is_processed=0)]
    rows = [bill(1, adjustment_comments="AB12CD qr"), bill(2, adjustment_comments="ZZ"),
            bill(3, adjustment_comments=None), bill(4, adjustment_comments=" AB12CD")]
    t = tables(spark, outlets=OUTLETS, app_orders=orders, bills=rows)
    master = reconcile.recon_master(spark, t).collect()
    assert sorted((r.sale_id, r.app_order_id) for r in master) == [(1, 1), (1, 2), (2, 3), (3, None), (4, None)]
    counts = {r.category: r.total_count for r in reconcile.recon_counts(spark, t).collect()}
    assert counts == {"All Sales": 4, "Matched (App Orders)": 3, "Unmatched (Normal Sales)": 2}
    numbered = reconcile.recon_master_matched_first(spark, t).collect()
    assert [(r.row_no, r.sale_id) for r in sorted(numbered, key=lambda r: r.row_no)] == [
        (1, 1), (2, 1), (3, 2), (4, 3), (5, 4)]


def test_category_targets_match_groups_by_canonical_name(spark):
    sheet = [dict(target_id=1, kind="category", shop_id=2, category_id=1, category_name="SALES - ROLL",
                  monthly_target=D("50.00"), is_active=True),
             dict(target_id=2, kind="category", shop_id=2, category_id=2, category_name="SALES - GRILL",
                  monthly_target=D("0.00"), is_active=True),
             dict(target_id=3, kind="category", shop_id=2, category_id=3, category_name="SALES - SOUPS",
                  monthly_target=D("10.00"), is_active=True)]
    lines = [dict(sale_line_item_id=1, shop_id=2, sale_id=1, unit_price=D("60.00"), qty=D("1.00"), product_item_id=1, product_code="A"),
             dict(sale_line_item_id=2, shop_id=2, sale_id=1, unit_price=D("40.00"), qty=D("1.00"), product_item_id=2, product_code="B")]
    codes = [dict(product_item_id=1, field_name="Sales-Rolls", product_code="A"),
             dict(product_item_id=2, field_name="grill sales", product_code="B")]
    t = tables(spark, outlets=OUTLETS, target_sheet=sheet, bill_lines=lines, barcodes=codes, bills=[bill(1, net="100.00")])
    got = collect(targets.category_target_bonus(spark, t), "target_id")
    assert got[1]["product"] == "Sales-Rolls" and got[1]["current"] == pytest.approx(60.0)
    assert got[1]["achievement_pct"] == pytest.approx(120.0) and got[1]["bonus"] == pytest.approx(30.0)
    assert got[2]["achievement_pct"] == 0.0 and got[2]["bonus"] == 0.0  # zero target never achieved
    assert got[3]["product"] == "SALES - SOUPS" and got[3]["current"] == 0.0


def test_roster_needs_id_and_name_to_pair(spark):
    staff = [dict(shop_employee_id=7, shop_id=2, field_name="Ana Test")]
    sheet = [dict(target_id=1, kind="qr_roster", shop_id=2, employee_id=7, employee_name="Ana Test", is_active=True),
             dict(target_id=2, kind="qr_roster", shop_id=2, employee_id=7, employee_name="ANA", is_active=True)]
    t = tables(spark, outlets=OUTLETS, staff=staff, target_sheet=sheet, bills=[bill(1, employee_id=7, net="50.00")])
    got = collect(targets.roster_qr_commission(spark, t), "target_id")
    assert got[1]["current_sale"] == D("50.00") and got[1]["commission"] == D("1.0000")
    assert got[2]["current_sale"] == D("0.00") and got[2]["sale_shop_id"] is None
    nobody = tables(spark, outlets=OUTLETS, staff=staff, target_sheet=sheet, bills=[bill(1, employee_id=9)])
    assert targets.roster_qr_commission(spark, nobody).count() == 0


def test_zero_target_with_and_without_sales(spark):
    branches = [dict(shop_id=2, branch_name="N", is_active=True, monthly_target=D("0.00")),
                dict(shop_id=3, branch_name="S", is_active=True, monthly_target=None)]
    t = tables(spark, outlets=OUTLETS, branch_setup=branches, bills=[bill(1)])
    got = collect(targets.branch_target_progress(spark, t, mode="Unfiltered"), "shop_id")
    assert got[2]["achieved_pct"] == 0.0 and got[2]["remaining_target"] == D("-100.00")
    assert got[3]["monthly_target"] == D("0.00") and got[3]["achieved_pct"] == 0.0


def test_channel_shares_round_exact_ties_not_binary_approximations(spark):
    # 49 of 80 is exactly 61.25 %; as a double it is 61.25000000000001
    rows = [bill(i, cust_name="Takeaway") for i in range(1, 50)]
    rows += [bill(i, cust_name="Dine In") for i in range(50, 81)]
    got = collect(sales.order_type_mix(spark, tables(spark, outlets=OUTLETS, bills=rows)), "order_type")
    assert got["Takeaway"]["orders_pct"] == 61.2
    assert got["Dine In"]["orders_pct"] == 38.8  # 38.75


def test_options_keep_empty_branches_and_join_lines_on_the_full_key(spark):
    t = tables(spark, outlets=OUTLETS, bills=[bill(1), bill(2, shop_id=3, cust_name=None)])
    kept = collect(sales.branch_summary(spark, t, keep_empty=True), "shop_id")
    assert set(kept) == {2, 3, 4} and kept[3]["total_sales"] == 0
    lines = [dict(sale_line_item_id=1, shop_id=2, sale_id=5, unit_price=D("10.00"), qty=D("1.00"),
                  product_item_id=1, product_code="A")]
    codes = [dict(product_item_id=1, field_name="Grill", product_code="A")]
    shared = tables(spark, outlets=OUTLETS, bill_lines=lines, barcodes=codes,
                    bills=[bill(5, shop_id=2, net="10.00"), bill(5, shop_id=3, net="20.00", invoice_no=7)])
    own = products.product_allocation_by_shop(spark, shared, line_key=("sale_id", "shop_id")).collect()
    assert [(r.shop_id, r.allocated_net) for r in own] == [(2, pytest.approx(10.0))]
