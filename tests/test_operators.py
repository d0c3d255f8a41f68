"""Operators checked against brute force, exact round trips and laws."""

import datetime as dt
import random
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from support import tables
from tillpoint.functions.json_text import is_json_object
from tillpoint.functions.names import canonical_category
from tillpoint.operators.merge import BatchRejected
from tillpoint.operators.ordering import number_rows
from tillpoint.plans import insights, maintenance
from tillpoint.plans.ingest import merge_bill_versions
from tillpoint.operators.current import current_bills
from tillpoint.sources.delimited import read_csv_text, write_csv
from tillpoint.sources.snapshots import SnapshotTable


def test_number_rows_matches_single_task_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a INT, b INT").repartition(13)
    order = [F.col("a").desc(), F.col("b").asc()]
    got = {(r.a, r.b): r.n for r in number_rows(df, order, "n").collect()}
    want = {(r.a, r.b): r.n for r in df.withColumn("n", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


@pytest.mark.parametrize("name, canonical", [
    ("SALES - GRILL", "GRILL"), ("Sales-Rolls", "ROLL"), ("Side Orders", "SIDE ORDER"),
    ("SALES - SIDE ORDER", "SIDE ORDER"), ("grill sales", "GRILL"), ("  Sales -  Hot--Rolls ", "HOT ROLL"),
    ("SALES-GRILL", "GRILL"), ("Sides & Orders", "SIDE & ORDER"), ("SALES", ""), (None, None),
])
def test_canonical_category(spark, name, canonical):
    (row,) = spark.createDataFrame([(name,)], "n STRING").select(canonical_category("n").alias("c")).collect()
    assert row.c == canonical


@pytest.mark.parametrize("text, ok", [
    ('{"a": 1}', True), ('{"a": {"b": [1, 2]}}', True), ("{}", True), (' {"a":1} ', True),
    ('{"a": 1', False), ("[1, 2]", False), ('"x"', False), ('{"a": 1} tail', False), ('{"a":1}{"b":2}', False),
    ('{"a":1}] x [', False), ("{'a': 1}", False), ('{"a": 1,}', False), ("", False), (None, False),
])
def test_json_object_check(spark, text, ok):
    (row,) = spark.createDataFrame([(text,)], "p STRING").select(is_json_object("p").alias("ok")).collect()
    assert row.ok is ok


def test_csv_round_trip_keeps_values(spark, scratch):
    # made-up text with delimiters, quotes, line breaks and blanks
    rows = [("a,b", 'say "hi"', "line1\nline2", "  padded  ", D("12.50")), (None, "", "ünïcode", "x", None)]
    df = spark.createDataFrame(rows, "c1 STRING, c2 STRING, c3 STRING, c4 STRING, c5 DECIMAL(18,2)")
    write_csv(df.repartition(2), f"{scratch}/out")
    back = read_csv_text(spark, f"{scratch}/out", df.columns).collect()
    want = {("a,b", 'say "hi"', "line1\nline2", "  padded  ", "12.50"), (None, "", "ünïcode", "x", None)}
    assert {tuple(r) for r in back} == want


def test_snapshot_reads_only_committed_versions(spark, scratch):
    snap = SnapshotTable(spark, f"{scratch}/t")
    assert snap.latest() is None
    v1 = snap.commit(spark.range(3))
    # an interrupted write leaves a folder without the commit marker
    spark.range(10).write.parquet(f"{scratch}/t/v=00000002")
    import os
    os.remove(f"{scratch}/t/v=00000002/_SUCCESS")
    assert snap.latest() == v1 and snap.read().count() == 3
    v3 = snap.commit(spark.range(5))
    assert v3 == 3 and snap.read().count() == 5


def _bills(spark, rows):
    return tables(spark, bills=rows).bills


def test_bill_merge_is_idempotent_and_equals_current_of_all(spark):
    t0 = dt.datetime(2026, 1, 1, 10)
    def row(sid, net, minutes, comment=None):
        return dict(sale_id=sid, shop_id=1, invoice_no=1, sale_date=t0, net_amount=D(net),
                    additional_comments=comment, synced_at=t0 + dt.timedelta(minutes=minutes))
    old = [row(1, "10.00", 1), row(2, "20.00", 1), row(2, "21.00", 2)]
    new = [row(2, "25.00", 9, "fixed"), row(3, "30.00", 9), row(3, "30.00", 9)]
    existing = current_bills(_bills(spark, old))
    batch = _bills(spark, new)
    once = merge_bill_versions(existing, batch)
    twice = merge_bill_versions(once, batch)
    everything = current_bills(_bills(spark, old + new))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, everything.collect()))


def test_upserts_replay_to_the_same_table(spark):
    branches = [dict(shop_id=1, branch_name="old", is_active=False, monthly_target=D("5.00"))]
    outlets = [dict(shop_id=1, shop_name="One", shop_code="1"), dict(shop_id=2, shop_name="Two", shop_code="2")]
    t = tables(spark, branch_setup=branches, outlets=outlets)
    batch = t.outlets.select("shop_id", "shop_name")
    once = maintenance.merge_branches(t.branch_setup, batch)
    twice = maintenance.merge_branches(once, batch)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert sorted(map(tuple, once.collect())) == [(1, "One", True, D("5.00")), (2, "Two", True, None)]


def test_batches_with_repeated_keys_are_refused(spark):
    t = tables(spark, outlets=[dict(shop_id=1, shop_name="a", shop_code="a"), dict(shop_id=1, shop_name="b", shop_code="b")])
    with pytest.raises(BatchRejected):
        maintenance.merge_branches(t.branch_setup, t.outlets.select("shop_id", "shop_name"))


def test_target_merge_updates_every_copy_and_numbers_new_rows(spark):
    sheet = [dict(target_id=5, kind="category", shop_id=1, category_id=1, monthly_target=D("1.00"), is_active=False),
             dict(target_id=6, kind="category", shop_id=1, category_id=1, monthly_target=D("2.00"), is_active=True),
             dict(target_id=9, kind="employee", shop_id=1, employee_id=4, monthly_target=D("2.00"), is_active=True)]
    t = tables(spark, target_sheet=sheet)
    batch = spark.createDataFrame([(3, 1, D("7.00")), (1, 1, D("7.00")), (2, 1, D("7.00"))],
                                  "shop_id BIGINT, category_id BIGINT, monthly_target DECIMAL(18,2)")
    existing = t.target_sheet.where("kind = 'category'")
    merged = maintenance.merge_targets(existing, batch, ["shop_id", "category_id"], F.lit(9))
    got = sorted(map(tuple, merged.collect()))
    assert got == [(5, 1, 1, D("7.00"), False), (6, 1, 1, D("7.00"), True),
                   (10, 2, 1, D("7.00"), True), (11, 3, 1, D("7.00"), True)]


def test_approximate_measures_stay_within_their_bounds(spark):
    rnd = random.Random(3)
    t0 = dt.datetime(2026, 1, 5, 12)
    rows = []
    for i in range(20000):
        shop = 1 if i % 3 else 2
        name = None if i % 17 == 0 else f"Guest {rnd.randint(0, 6000)}"
        rows.append(dict(sale_id=i, shop_id=shop, invoice_no=i, sale_date=t0, synced_at=t0, cust_name=name,
                         net_amount=D(rnd.randint(0, 100000)) / 100))
    t = tables(spark, bills=rows)
    est = {r.shop_id: r.customers for r in insights.approx_distinct_customers(spark, t).collect()}
    for shop in (1, 2):
        exact = len({r["cust_name"] for r in rows if r["shop_id"] == shop and r["cust_name"] is not None})
        assert abs(est[shop] - exact) <= 0.05 * exact
    for r in insights.approx_bill_value_quantiles(spark, t).collect():
        values = sorted(x["net_amount"] for x in rows if x["shop_id"] == r.shop_id)
        n = len(values)
        assert r.bills == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_forecast_follows_a_linear_trend(spark):
    # six months of made-up sales rising by 1000 a month in one shop and group
    lines, bills, month_sales = [], [], []
    for m in range(6):
        amount = 5000 + 1000 * m
        month_sales.append(amount)
        when = dt.datetime(2026, 1 + m, 10, 12)
        bills.append(dict(sale_id=m, shop_id=2, invoice_no=m, sale_date=when, synced_at=when, net_amount=D(amount)))
        lines.append(dict(sale_line_item_id=m, shop_id=2, sale_id=m, unit_price=D("1.00"), qty=D("1.00"),
                          product_item_id=1, product_code="G"))
    t = tables(spark, bills=bills, bill_lines=lines, barcodes=[dict(product_item_id=1, field_name="Sales - Grill", product_code="G")],
               target_sheet=[dict(target_id=1, kind="category", shop_id=2, category_id=1, category_name="SALES - GRILL",
                                  monthly_target=D("9000.00"), is_active=True)])
    (row,) = insights.target_suggestion_forecast(spark, t).collect()
    slope, intercept = np.polyfit(np.arange(6), np.array(month_sales, dtype=float), 1)
    assert row.forecast_month == dt.date(2026, 7, 1)
    assert row.category == "GRILL" and row.months_used == 6
    assert row.trend_per_month == pytest.approx(slope)
    assert row.forecast_net_sales == pytest.approx(intercept + slope * 6)
    assert row.current_target == D("9000.00")
    assert row.suggested_target == D("12000.00")  # 11000 plus 5%, rounded up to a thousand


def test_labels_and_formatted_numbers(spark):
    from tillpoint.functions.labels import (
        format_amount, format_percent, id_from_label, id_label, name_or_id, parse_amount,
    )

    df = spark.createDataFrame([("Ana Test", 17, D("1234567.5"), 12.25)], "name STRING, id BIGINT, amount DECIMAL(18,2), pct DOUBLE")
    row = df.select(
        format_amount("amount", "PKR").alias("money"),
        format_percent("pct").alias("pct"),
        id_label("name", "id").alias("label"),
        id_from_label(id_label("name", "id")).alias("back"),
        parse_amount(format_amount("amount", "PKR", 2)).alias("parsed"),
        name_or_id(F.lit(None).cast("string"), "id").alias("fallback"),
    ).collect()[0]
    assert row.money == "PKR 1,234,568" and row.pct == "12.2%"
    assert row.label == "Ana Test (ID: 17)" and row.back == 17
    assert row.parsed == D("1234567.50") and row.fallback == "ID: 17"
