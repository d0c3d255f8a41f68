"""Edge cases of the reports on outlets, of app-order payloads and of uploaded targets. All rows are made up."""

import datetime as dt
from decimal import Decimal as D

import pytest

from support import tables
from tillpoint.functions.json_text import is_json_object, json_amount
from tillpoint.plans import app_items, inventory, operations, uploads
from tillpoint.sources.parts import PartedTables

DAY = dt.datetime(2026, 1, 31)
hour = lambda h, m=0: DAY + dt.timedelta(hours=h, minutes=m)


def test_complaints_at_one_time_repeat_each_other_once(spark):
    complaint = lambda i, at, customer=5, shop=1: dict(incident_id=i, kind="complaint", shop_id=shop, occurred_at=at, customer_id=customer)
    rows = [complaint(2, hour(0)), complaint(1, hour(0)), complaint(3, hour(720)), complaint(4, hour(1441), shop=None),
            complaint(5, hour(0), None), complaint(6, hour(1), None), complaint(7, None)]
    got = {(r.shop_id, r.month.month): (r.complaints, r.repeats) for r in operations.repeat_complaints(spark, tables(spark, shop_incidents=rows)).collect()}
    assert got == {(1, 1): (4, 1), (1, 3): (1, 1), (None, 4): (1, 0)}


def test_lead_time_quantiles_are_values_that_occur(spark):
    moves = [dict(str_item_id=i, dispatch_shop_id=1, receive_shop_id=2) for i in range(13)]
    times = [dict(str_item_id=i, dispatched_at=DAY, received_at=hour(0, 20 * i)) for i in range(10)]
    times += [dict(str_item_id=10, dispatched_at=DAY), dict(str_item_id=11, dispatched_at=hour(1), received_at=DAY), dict(str_item_id=12)]
    (r,) = inventory.transfer_lead_times(spark, tables(spark, stock_moves=moves + moves[:1], transfer_times=times)).collect()
    assert (r.timed_lines, r.under_way, r.clock_errors) == (10, 1, 1)
    assert [round(60 * x) for x in (r.avg_hours, r.median_hours, r.p90_hours, r.max_hours)] == [90, 80, 160, 180]


PAYLOADS = [
    '{"items":[{"sku":"a","qty":2},"{\\"sku\\":1}",5,null,{"sku":5,"qty":"3"},{"sku":"5","qty":3.0},{},[{"sku":"b"}],{"sku":"c","sku":"c","qty":99999999999999999999}]}',
    '{"items":"[1]"}', '{"items":[]} x', '{"items":[{"sku":"a"}', "{'items':[]}", '[{"items":[]}]', '{"a":1,"a":2}', '{"items":[],"x":NaN}',
    '{"x":"' + "long \\\" " * 30_000 + '","items":[{"qty":-1}]}']


def test_only_objects_become_items_and_unreadable_orders_are_set_aside(spark, scratch):
    orders = [dict(id=i, external_order_id="ABC123", payload=p, created_at=DAY, is_processed=1) for i, p in enumerate(PAYLOADS)]
    got = sorted((r.id, r.line_no, r.sku, r.qty) for r in app_items.ingest_app_order_items(spark, tables(spark, app_orders=orders), scratch).collect())
    assert got == [(0, 1, "a", 2), (0, 5, None, None), (0, 6, "5", None), (0, 7, None, None), (0, 9, "c", None), (8, 1, None, -1)]
    aside = PartedTables(spark, scratch).read("unreadable", "id LONG, payload STRING, reason STRING").collect()
    assert {r.id: r.reason for r in aside} == {1: "no items", 2: "no JSON object", 3: "no JSON object", 4: "no JSON object",
                                               5: "no JSON object", 6: "no items", 7: "no JSON object"}
    assert all(r.payload == PAYLOADS[r.id] for r in aside)


def test_amounts_are_read_exactly_or_not_at_all(spark):
    texts = {"12.50": D("12.50"), "9999999999999999.99": D("9999999999999999.99"), "1e2": D(100), "12.505": None, "1e-30": None,
             "1e17": None, '"12.50"': None, "null": None, "-3": D(-3), "12.500": D("12.50")}
    df = spark.createDataFrame([(k, f'{{"total":{k}}}') for k in texts], "k STRING, p STRING")
    assert {r.k: r.a for r in df.select("k", json_amount("p", "total").alias("a")).collect()} == texts
    assert df.where(is_json_object("p")).count() == len(texts)


def test_upload_lines_need_one_employee_one_branch_and_a_number(spark, scratch, monkeypatch):
    t = tables(spark, staff=[dict(shop_employee_id=i, field_name=n) for i, n in enumerate(("Ada", "Bo", "Bo", None, "Cy - Dee"))],
               branch_setup=[dict(shop_id=1, branch_name="North"), dict(shop_id=2, branch_name="South")])
    lines = [(1, "Ada - North (Target: 5)", "PKR 1,234.50"), (2, "Bo - North (Target: 5)", "5"), (3, "Ada - West", " 7 "),
             (4, "Ada - South - old (x)", "n/a"), (5, "Ada", "1"), (6, "Cy - Dee - North", "1"), (7, None, None), (8, "Ada - South", " 7 ")]
    upload = spark.createDataFrame(lines, "target_id LONG, label STRING, amount_text STRING")
    got = {r.target_id: (r.employee_id, r.shop_id, r.amount, r.accepted) for r in uploads.import_target_upload(spark, t, upload, scratch).collect()}
    assert got == {1: (0, 1, D("1234.50"), True), 2: (None, 1, D(5), False), 3: (0, None, D(7), False), 4: (0, 2, D(0), False),
                   5: (0, None, D(1), False), 6: (None, None, D(1), False), 7: (None, None, D(0), False), 8: (0, 2, D(7), True)}
    store = PartedTables(spark, scratch)
    counts = lambda: [store.read(name, uploads.UPLOAD).count() for name in ("targets", "rejected")]
    before = counts()
    monkeypatch.setattr(PartedTables, "commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
    with pytest.raises(KeyboardInterrupt):
        uploads.import_target_upload(spark, t, upload.limit(1), scratch)
    assert before == counts() == [2, 6]
