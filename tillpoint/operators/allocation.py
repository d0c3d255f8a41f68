"""Proportional allocation of a bill's net amount over its lines.

Each line receives ``line_value / bill_value × net_amount`` where
``line_value = qty × unit_price`` and ``bill_value`` sums the line values of
every line sharing the bill's join key. The allocated amounts of a bill add up
to its net amount whenever all its lines have a value and the bill value is
not zero.

Plan shape: lines and the selected bills are joined once on the join key.
After the join every bill row sits with all lines of its key, so the bill
value is a sum over the bill's own rows; the join's hash partitioning on the
key already satisfies that window, so no further shuffle happens and the
bills are planned once (a second use of the bill selection would be planned
and shuffled again). Repeated lines are found by the same sort that the bill
value needs: a sort can spill early, while a ``distinct`` here would hold all rows
of a task in two hash tables besides it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.operators.current import latest_rows
from tillpoint.sources.schemas import BILL_KEY


def line_value(qty: str = "qty", price: str = "unit_price") -> Column:
    """Line value: quantity times unit price (null when either is null)."""
    return F.col(qty) * F.col(price)


def allocated_share(value: Column, total: Column, net: Column) -> Column:
    """``value / total × net`` as a double; null when the total is 0 or any
    factor is null."""
    return F.when(total != 0, value.cast("double") / total.cast("double") * net.cast("double"))


def allocate(bills: DataFrame, lines: DataFrame, key: Sequence[str],
             bill_cols: Sequence[str] = ("shop_id", "net_amount")) -> DataFrame:
    """Lines of the selected ``bills`` with ``line_value``, ``bill_value`` and
    ``allocated_net``, one row per (line, bill) pair.

    ``key`` joins lines to bills (``["sale_id"]`` joins across shops that share
    a sale id, as the shop reports do; ``["sale_id", "shop_id"]`` is the full
    line key). ``bills`` must be current bills (unique on the bill key).
    Repeated line rows count once; they are dropped after the join, in its
    partitions, so lines of other bills are never compared.
    ``bill_cols`` are carried from the bill; a bill column that is also a
    line column is prefixed ``bill_``.
    """
    key = list(key)
    renamed = {c: (f"bill_{c}" if c in lines.columns and c not in key else c) for c in BILL_KEY}
    carried = {c: (f"bill_{c}" if c in lines.columns and c not in key else c) for c in bill_cols}
    names = dict(renamed)
    names.update(carried)
    bill_side = bills.select(*[F.col(c).alias(n) for c, n in names.items()])
    joined = lines.join(bill_side, key)
    bill_key = [renamed[c] for c in BILL_KEY]
    rest = [c for c in joined.columns if c not in bill_key]
    once = latest_rows(joined, bill_key + rest, [F.lit(1)]).withColumn("line_value", line_value())
    per_bill = Window.partitionBy(*bill_key)
    net_col = names.get("net_amount", "net_amount")
    out = once.withColumn("bill_value", F.sum("line_value").over(per_bill))
    out = out.withColumn("allocated_net", allocated_share(F.col("line_value"), F.col("bill_value"), F.col(net_col)))
    extra = [n for c, n in renamed.items() if c not in carried and c not in key]
    return out.drop(*extra)
