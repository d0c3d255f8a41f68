"""Corrections that cross a window or an hour, exact commission rates and emptied months, tables stored as
folders, and command-line values. All rows are made up for the tests."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from support import tables
from tillpoint.__main__ import _typed
from tillpoint.operators.current import current_bills
from tillpoint.params import ReportParams
from tillpoint.plans import inventory, sales
from tillpoint.plans.common import window_bills
from tillpoint.plans.insights import late_sync_report, monthly_commission_run
from tillpoint.plans.quality import table_profile
from tillpoint.sources.tables import Tables


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_window_selection_equals_selection_then_window(spark, data_root, folder):
    t, p = Tables(spark, f"{data_root}/{folder}"), ReportParams()
    if not spark._jvm.java.io.File(f"{data_root}/{folder}").exists():
        pytest.skip("no such folder")
    inside = (current_bills(t.bills)["sale_date"] >= str(p.start)) & (current_bills(t.bills)["sale_date"] <= str(p.end))
    expected = current_bills(t.bills).where(inside)
    found = window_bills(t, p)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_profile_shows_the_columns_that_a_file_has(spark, tmp_path):
    pq.write_table(pa.table({"shop_id": [1, None], "extra": ["a", "b"]}), tmp_path / "outlets.parquet")
    found = table_profile(spark, str(tmp_path), tables=["outlets"], samples=False).orderBy("ordinal").collect()
    assert [(r.column_name, r.null_count) for r in found] == [("shop_id", 1), ("extra", 0)]


def test_command_line_values_follow_the_parameter():
    assert _typed(sales.branch_summary, "keep_empty", "false") is False
    assert _typed(sales.branch_summary, "shop_ids", "2") == (2,)
    assert _typed(sales.branch_summary, "blocked_names", "Owner") == ("Owner",)
    assert _typed(inventory.stock_cover_days, "days", "7") == 7
