"""Tables in parts, and bills and daily sales kept current in them. All rows are made up for the tests."""

import datetime as dt

import pytest

from support import frame
from tillpoint.operators.current import current_bills
from tillpoint.plans import upkeep
from tillpoint.sources.parts import PartedTables

MONTH = dt.timedelta(days=31)


def files(folder):
    return {p: p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_a_change_to_two_tables_shows_only_once_it_is_committed(spark, scratch):
    store = PartedTables(spark, scratch)
    rows = lambda *pairs: spark.createDataFrame(pairs, "n LONG, part STRING")
    read = lambda table: sorted(r.n for r in store.read(table, "n LONG").collect())
    store.commit(store.stage("a", rows((1, "x"), (2, "y")), "n LONG"), store.stage("b", rows((5, "x")), "n LONG"))
    first = store.stage("a", rows((3, "y")), "n LONG", ["y"])
    second = store.stage("b", rows(), "n LONG")
    assert (read("a"), read("b")) == ([1, 2], [5])  # a job stopped here has changed nothing
    store.commit(first, second)
    assert (read("a"), read("b")) == ([1, 3], [])
    assert sorted(r.n for r in store.read("a", "n LONG", ["x"]).collect()) == [1]


def daily(spark, root, rows):
    got = upkeep.refresh_daily_sales(spark, root, frame(spark, "bills", rows)).collect()
    return {(r.shop_id, r.sale_day): (r.bills, r.net_sales, r.restated) for r in got}


def test_a_bill_batch_applied_twice_changes_nothing(spark, data_root, scratch):
    rows = spark.read.parquet(f"{data_root}/odd/bills.parquet")
    early = "synced_at < timestamp_ntz'2026-01-01'"
    upkeep.upsert_bill_corrections(spark, scratch, rows.where(early))
    once = upkeep.upsert_bill_corrections(spark, scratch, rows.where(f"not ({early})"))
    twice = upkeep.upsert_bill_corrections(spark, scratch, rows.where(f"not ({early})"))
    want = current_bills(rows).select(once.columns)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(want).isEmpty() and want.exceptAll(once).isEmpty()
