"""Queries without an exact answer, checked on the odd-row tables against
exact values computed independently in DuckDB."""

import pytest

from support import duck_rows
from tillpoint.plans import insights

CURRENT = """
WITH cur AS (
    SELECT * FROM bills
    QUALIFY row_number() OVER (
        PARTITION BY sale_id, shop_id, invoice_no
        ORDER BY synced_at DESC NULLS LAST, net_amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                 gross_amount DESC NULLS LAST, adjustment_comments DESC NULLS LAST, employee_id DESC NULLS LAST,
                 cust_name DESC NULLS LAST, external_ref_id DESC NULLS LAST, external_ref_type DESC NULLS LAST,
                 additional_comments DESC NULLS LAST) = 1
)
"""


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_customers_within_five_percent(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck_rows(path, CURRENT + """
        SELECT shop_id, CAST(date_trunc('month', sale_date) AS DATE), count(*), count(DISTINCT cust_name)
        FROM cur GROUP BY ALL""")}
    got = {(r.shop_id, r.month): (r.bills, r.customers) for r in insights.approx_distinct_customers(spark, path).collect()}
    assert set(got) == set(exact)
    for k, (bills, customers) in got.items():
        want_bills, want = exact[k]
        assert bills == want_bills
        assert abs(customers - want) <= 0.05 * want and (customers == 0) == (want == 0)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_bill_value_quantiles_within_rank_bounds(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    values = {}
    for shop, net in duck_rows(path, CURRENT + "SELECT shop_id, net_amount FROM cur WHERE net_amount IS NOT NULL"):
        values.setdefault(shop, []).append(net)
    rows = insights.approx_bill_value_quantiles(spark, path).collect()
    assert {r.shop_id for r in rows} == set(values)
    for r in rows:
        xs = values[r.shop_id]
        n = len(xs)
        assert r.bills == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert sum(x < v for x in xs) <= (q + 0.01) * n
            assert sum(x <= v for x in xs) >= (q - 0.01) * n


def test_forecast_on_the_odd_tables_is_whole_and_non_negative(spark, data_root):
    rows = insights.target_suggestion_forecast(spark, f"{data_root}/odd").collect()
    assert rows
    keys = [(r.shop_id, r.category) for r in rows]
    assert len(keys) == len(set(keys))
    for r in rows:
        assert r.forecast_net_sales >= 0 and r.months_used == 6
        assert r.suggested_target >= 0 and r.suggested_target % 1000 == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_app_order_flags_match_a_brute_force_pass(spark, data_root, folder):
    import json

    import pyarrow.parquet as pq

    from tillpoint.plans.ingest import flag_app_orders
    from tillpoint.sources.tables import Tables

    path = f"{data_root}/{folder}"
    orders = pq.read_table(f"{path}/app_orders.parquet").to_pandas()

    def strict_object(text):
        if text is None:
            return False
        try:
            value = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            return False
        return isinstance(value, dict)

    first = orders.sort_values(["created_at", "id"]).groupby("external_order_id", dropna=False).head(1)
    want = {int(i): (int(i) in set(first["id"]), strict_object(p)) for i, p in zip(orders["id"], orders["payload"])}
    got = {r.id: (r.first_of_ref, r.payload_ok) for r in flag_app_orders(Tables(spark, path).app_orders).collect()}
    assert got == want


def test_table_profile_matches_the_files(spark, data_root):
    import pyarrow.parquet as pq

    from tillpoint.plans.quality import PROFILED, table_profile

    path = f"{data_root}/odd"
    got = {(r.table_name, r.column_name): (r.ordinal, r.null_count, r.row_count)
           for r in table_profile(spark, path, samples=False).collect()}
    want = {}
    for name in PROFILED:
        table = pq.read_table(f"{path}/{name}.parquet")
        for i, column in enumerate(table.column_names):
            want[(name, column)] = (i + 1, table.column(column).null_count, table.num_rows)
    assert got == want
