"""Laws the reports obey on the odd-row tables."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillpoint.plans import channel, products, reconcile


@pytest.fixture
def odd(data_root):
    return f"{data_root}/odd"


def test_matched_plus_unmatched_exceeds_all_by_the_extra_pairs(spark, odd):
    counts = {r.category: r.total_count for r in reconcile.recon_counts(spark, odd).collect()}
    master = reconcile.recon_master(spark, odd)
    extra = master.count() - master.select("sale_id", "shop_id", "invoice_no").distinct().count()
    assert counts["Matched (App Orders)"] + counts["Unmatched (Normal Sales)"] - counts["All Sales"] == extra
    assert counts["Unmatched (Normal Sales)"] == master.where("match_status = 'Unmatch'").count()


def test_qr_and_normal_make_up_the_total(spark, odd):
    for r in channel.employee_channel_split(spark, odd).collect():
        assert r.qr_sales + r.normal_sales == r.total_sales
        assert r.qr_transactions + r.normal_transactions >= r.total_transactions


def test_allocated_amounts_add_up_to_the_net_amount(spark, odd):
    lines = products.line_allocation(spark, odd)
    per_bill = lines.groupBy("sale_id", "shop_id", "invoice_no").agg(
        F.sum("allocated_net").alias("allocated"),
        F.count_if(F.col("allocated_net").isNull()).alias("missing"),
    )
    from tillpoint.operators.current import current_bills
    from tillpoint.sources.tables import Tables

    bills = current_bills(Tables(spark, odd).bills).select("sale_id", "shop_id", "invoice_no", "net_amount")
    checked = per_bill.where("missing = 0").join(bills, ["sale_id", "shop_id", "invoice_no"]).collect()
    assert checked
    for r in checked:
        assert r.allocated == pytest.approx(float(r.net_amount or Decimal(0)), abs=1e-6)


def test_deduplicated_external_ids_make_matches_add_up(spark, odd):
    counts = {r.category: r.total_count for r in reconcile.recon_counts(spark, odd, dedupe_external=True).collect()}
    assert counts["Matched (App Orders)"] + counts["Unmatched (Normal Sales)"] == counts["All Sales"]
    master = reconcile.recon_master(spark, odd, dedupe_external=True)
    assert master.count() == counts["All Sales"]
    assert master.where("match_status = 'Match'").count() == counts["Matched (App Orders)"]


def test_deduplicated_summary_counts_each_bill_once(spark, odd):
    rows = reconcile.recon_employee_summary(spark, odd, dedupe_external=True, end="2026-01-31").collect()
    assert rows and all(r.matched_count + r.unmatched_count == r.total_count for r in rows)
