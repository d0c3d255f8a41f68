"""Command line: run one report or job and write its result.

    python -m tillpoint REPORT SOURCE_FOLDER OUTPUT_PATH [--format parquet] [--set name=value ...]

REPORT is any function of ``tillpoint.plans`` or ``tillpoint.streaming``
that runs from ``(spark, source)`` alone; ``--set`` passes keyword parameters (dates as
YYYY-MM-DD, lists comma-separated). The result is written with Spark's
writer (a folder of part files); nothing is collected.
"""

from __future__ import annotations

import argparse
import importlib
from decimal import Decimal, InvalidOperation
import inspect
import pkgutil

from pyspark.sql import SparkSession

import tillpoint.plans
import tillpoint.streaming
from tillpoint.params import ReportParams


def available_reports() -> dict:
    """Every function of the plans and streaming modules taking (spark, source), by name."""
    found = {}
    for package in (tillpoint.plans, tillpoint.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                if fn.__module__ != module.__name__ or name.startswith("_"):
                    continue
                params = list(inspect.signature(fn).parameters.values())
                runnable = all(p.default is not inspect.Parameter.empty or p.kind in (p.VAR_KEYWORD, p.VAR_POSITIONAL)
                               for p in params[2:])
                if [p.name for p in params[:2]] == ["spark", "source"] and runnable:
                    found[name] = fn
    return found


def _value(text: str):
    """Command-line value: comma lists become tuples, whole numbers ints,
    decimal numbers Decimals; anything else stays text."""
    if "," in text:
        return tuple(_value(x) for x in text.split(",") if x)
    try:
        return int(text)
    except ValueError:
        pass
    try:
        return Decimal(text)
    except InvalidOperation:
        return text


def _typed(report, name: str, text: str):
    """A command-line value in the form of the parameter's default."""
    own = inspect.signature(report).parameters.get(name)
    default = own.default if own else getattr(ReportParams(), name, None)
    if isinstance(default, bool):
        return text.strip().lower() in ("true", "yes", "1")
    if isinstance(default, (tuple, list, frozenset)):
        parts = [part for part in text.split(",") if part]
        return tuple(parts if any(isinstance(x, str) for x in default) else map(_value, parts))
    return text if isinstance(default, str) else _value(text)


def main(argv=None) -> None:
    """Parse the command line, run the report and write its result."""
    reports = available_reports()
    parser = argparse.ArgumentParser(prog="python -m tillpoint", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=sorted(reports))
    parser.add_argument("source")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    params = dict(item.split("=", 1) for item in args.set)
    spark = SparkSession.builder.appName(f"tillpoint-{args.report}").getOrCreate()
    df = reports[args.report](spark, args.source, **{k: _typed(reports[args.report], k, v) for k, v in params.items()})
    df.write.mode("errorifexists").format(args.format).option("header", "true").save(args.output)


if __name__ == "__main__":
    main()
