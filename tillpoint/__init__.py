"""tillpoint: restaurant-chain sales analytics as Spark DataFrame plans.

Every report is a lazy DataFrame built from Spark's own operators over the
point-of-sale tables (bills, bill lines, QR app orders, stock transfers,
outlets, staff, products) and the configuration tables (branches, targets).
Nothing is collected to the driver: the same code runs on a laptop sample and
on a cluster.

Layout:
    sources/    table schemas, loading, snapshot tables, CSV export
    functions/  column expressions (name canonicalisation, ratios, ...)
    operators/  reusable DataFrame transforms (current bills, filters,
                allocation, merges, checks)
    plans/      the reports and batch jobs, one function per query
    streaming/  Structured Streaming jobs
"""

from tillpoint.params import ReportParams, Mode

__all__ = ["ReportParams", "Mode"]
