"""Helpers shared by the tests: comparing a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import duckdb

TABLES = (
    "bills", "bill_lines", "app_orders", "stock_moves", "outlets", "staff", "product_defs", "product_map",
    "barcodes", "shop_stock", "branch_setup", "target_sheet", "transfer_times",
    "shop_incidents", "cash_closing", "attendance",
)


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _exact(v):
    """Value used for grouping rows: everything except doubles, normalised."""
    if v is None or isinstance(v, (bool, str)):
        return v
    if isinstance(v, float):
        return "<float>"
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
        return d.normalize() if d != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_exact(x) for x in v)
    return v


def _floats(row) -> tuple:
    return tuple(v for v in row if isinstance(v, float))


def _close(a: tuple, b: tuple, rel: float, abs_tol: float) -> bool:
    for x, y in zip(a, b):
        if math.isnan(x) and math.isnan(y):
            continue
        if not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
            return False
    return len(a) == len(b)


def diff(spark_rows, ref_rows, rel: float = 1e-9, abs_tol: float = 1e-6) -> tuple[list, list]:
    """Rows only in the first and only in the second result, as multisets.

    Non-double values must be equal (decimals compared by value); doubles
    are compared with a relative tolerance, since the two engines may sum in
    a different order.
    """
    groups = defaultdict(lambda: ([], []))
    for r in spark_rows:
        groups[tuple(_exact(v) for v in r)][0].append(_floats(r))
    for r in ref_rows:
        groups[tuple(_exact(v) for v in r)][1].append(_floats(r))
    only_a, only_b = [], []
    for key, (xs, ys) in groups.items():
        ys = list(ys)
        for x in xs:
            hit = next((i for i, y in enumerate(ys) if _close(x, y, rel, abs_tol)), None)
            if hit is None:
                only_a.append((key, x))
            else:
                ys.pop(hit)
        only_b.extend((key, y) for y in ys)
    return only_a, only_b


def frame(spark, table: str, rows: list[dict]):
    """A hand-made frame of a source table: columns not given are null."""
    from pyspark.sql.types import StructType

    from tillpoint.sources.schemas import SCHEMAS

    schema = StructType.fromDDL(SCHEMAS[table])
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def tables(spark, **rows_by_table):
    """Tables holding hand-made frames; tables not given are empty."""
    from tillpoint.sources.schemas import SCHEMAS
    from tillpoint.sources.tables import Tables

    frames = {name: frame(spark, name, rows_by_table.get(name, [])) for name in SCHEMAS}
    return Tables(spark, None, frames)
