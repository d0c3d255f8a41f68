"""The demand forecast: more exact than plain daily means, and blind to what came later. All single rows are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from support import duck_rows, tables
from tillpoint.plans.demand import item_demand_forecast

SOLD = """
SELECT shop_id, product_id, CAST(sold_at AS DATE) AS day, CAST(sum(qty) AS DOUBLE)
FROM (SELECT DISTINCT * FROM bill_lines)
JOIN (SELECT sale_id, shop_id, max(sale_date) AS sold_at FROM bills WHERE synced_at < TIMESTAMP '{until}' GROUP BY ALL) USING (sale_id, shop_id)
JOIN (SELECT DISTINCT product_item_id, product_id FROM product_map) USING (product_item_id) GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("as_of", [dt.date(2026, 2, 2), dt.date(2026, 6, 22)])
def test_errors_are_smaller_than_those_of_daily_means(spark, data_root, folder, as_of):
    path = f"{data_root}/{folder}"
    means, sold = {}, {(s, p, d): q for s, p, d, q in duck_rows(path, SOLD.format(until="2100-01-01"))}
    for shop, product, day, qty in duck_rows(path, SOLD.format(until=as_of)):
        if 0 < (as_of - day).days <= 84:
            means[shop, product] = means.get((shop, product), 0) + qty / 84
    found = {(r.shop_id, r.product_id, r.day): r.quantity for r in item_demand_forecast(spark, path, str(as_of)).collect()}
    assert set(found) == {(*pair, as_of + dt.timedelta(days=i)) for pair in means for i in range(7)}
    error = lambda guess: sum((guess(key) - sold.get(key, 0)) ** 2 for key in found)
    assert min(found.values()) >= 0 and error(found.get) < error(lambda key: means[key[:2]])


def test_later_rows_change_nothing_and_returns_give_no_negative_forecast(spark):
    at = lambda day, hour=0: dt.datetime(2026, 6, day, hour)
    bill = lambda i, sold, synced, shop=1: dict(sale_id=i, shop_id=shop, invoice_no=i, sale_date=sold, synced_at=synced)
    line = lambda i, sale, item, qty, shop=1: dict(sale_line_item_id=i, sale_id=sale, shop_id=shop, product_item_id=item, qty=Decimal(qty))
    items = [dict(product_id=10, product_item_id=1), dict(product_id=20, product_item_id=2)]
    known = [bill(1, at(1), at(1)), bill(2, at(20), at(21)), bill(4, at(3), at(3), 2)]
    lines = [line(1, 1, 1, 5), line(1, 1, 1, 5), line(2, 2, 2, -3), line(3, 3, 2, 9), line(4, 1, None, 9), line(5, 4, 2, -1, 2)]
    late = [bill(3, at(20), at(22)), bill(1, at(25), at(26)), bill(2, at(21), at(22, 1))]
    forecast = lambda bills: sorted(map(tuple, item_demand_forecast(
        spark, tables(spark, bills=bills, bill_lines=lines, product_map=items)).collect()))
    found = forecast(known)
    assert found == forecast(known + late)
    assert {row[:2] for row in found} == {(1, 10), (1, 20), (2, 20)} and len(found) == 21
    assert min(row[3] for row in found) == 0 < max(row[3] for row in found)
    assert forecast([]) == []
