"""Reference SQL of the reports, one ``<report>.sql`` file per report in the
``sql`` folder beside this module. Each statement is DuckDB SQL over the
source tables registered as views under their own names and states what the
report returns with the report's default parameters; the tests run both
and compare."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Report name to the text of its reference SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
