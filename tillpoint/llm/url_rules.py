"""URL filtering by host and path rules, looked up through short hash prefixes.

Each URL expands into its host suffixes combined with its path prefixes. Expressions meet the rules in
an equi-join on the first bytes of their SHA-256 digest; the full digest then confirms the match, and
the longest rule decides. Nothing but Spark functions runs on this path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (verdict, host with all its subdomains, path prefix)
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
PREFIX_BYTES = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def host_suffixes(host: Column) -> Column:
    """``a.b.c`` gives ``a.b.c``, ``b.c`` and ``c``."""
    labels = F.split(host, r"\.")
    return F.transform(labels, lambda _, at: F.array_join(F.slice(labels, at + 1, F.size(labels) - at), "."))


def path_prefixes(path: Column, longest: int) -> Column:
    """``/en/a`` gives ``/``, ``/en/`` and ``/en/a``: the path itself and all up to ``longest`` characters that end
    in a slash."""
    ends = F.filter(F.sequence(F.lit(1), F.greatest(F.least(F.length(path), F.lit(longest)), F.lit(1))),
                    lambda end: F.substring(path, end, F.lit(1)) == "/")
    return F.array_distinct(F.concat(F.transform(ends, lambda end: F.substring(path, F.lit(1), end)), F.array(path)))


def _digest(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat_ws("\n", host, path), 256))


def rule_table(spark: SparkSession, rules=SITE_RULES) -> DataFrame:
    """Rules as a table: ``verdict``, ``host``, ``path``."""
    rows = [F.struct(*[F.lit(v).alias(k) for k, v in zip(("verdict", "host", "path"), rule)]) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``
    (``page_id``, ``url``).

    A rule holds for its host and all subdomains, and for paths that begin with its path; a rule path
    without a slash at its end holds for exactly that path. The longest rule wins; between equally long
    ones the longer host, then ``block``. URLs without a rule, missing ones among them, have a null
    ``rule`` and the ``default`` verdict. Each place (host and path) is looked up once, however many
    pages share it.
    """
    longest = rules.agg(F.max(F.length("path"))).first()[0] or 0  # no longer prefix can meet a rule
    sites = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    signature = F.struct(
        _digest(F.col("host"), F.col("path")).alias("digest"), F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"), "verdict")
    by_prefix = rules.select(signature.alias("full")).groupBy(
        F.substring("full.digest", 1, PREFIX_BYTES).alias("prefix")).agg(F.collect_list("full").alias("candidates"))
    expressions = (
        sites.select("host", "path").distinct()
        .withColumn("suffix", F.explode(host_suffixes(F.col("host"))))
        .withColumn("start", F.explode(path_prefixes(F.col("path"), longest)))
        .select("host", "path", _digest(F.col("suffix"), F.col("start")).alias("own_digest"))
        .withColumn("prefix", F.substring("own_digest", 1, PREFIX_BYTES))
    )
    rank = F.struct(F.length("rule"), "host_length", F.col("verdict") == "block")
    decided = (
        expressions.join(by_prefix, "prefix")
        .select("host", "path", F.inline(F.filter("candidates", lambda full: full["digest"] == F.col("own_digest"))))
        .groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), rank).alias("found"))
    )
    return sites.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"))


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of ``SITE_RULES`` on every page of a folder's table."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rule_table(spark))
