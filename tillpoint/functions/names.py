"""Name handling: canonical report-group names, join keys, reference prefixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole words that are written in the plural in some report groups and in the
# singular in target categories.
PLURAL_WORDS = {"ROLLS": "ROLL", "ORDERS": "ORDER", "SIDES": "SIDE"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_category(c) -> Column:
    """Canonical form matching report groups ("SALES - GRILL", "Sales-Rolls")
    with target categories ("SALES - GRILL", "SALES - ROLL").

    Upper-case; delete every "SALES -", then every "SALES"; trim; "SIDE
    ORDERS" to "SIDE ORDER"; each "-" to a blank; split on runs of blanks;
    the plural words ROLLS, ORDERS, SIDES to singular; join with single
    blanks. The order of the steps matters (a "SALES -" prefix must go before
    the dash becomes a blank). Null stays null.
    """
    s = F.upper(_col(c))
    s = F.replace(s, F.lit("SALES -"), F.lit(""))
    s = F.replace(s, F.lit("SALES"), F.lit(""))
    s = F.trim(s)
    s = F.replace(s, F.lit("SIDE ORDERS"), F.lit("SIDE ORDER"))
    s = F.replace(s, F.lit("-"), F.lit(" "))
    words = F.filter(F.split(s, " +"), lambda w: w != F.lit(""))

    def singular(w: Column) -> Column:
        out = w
        for plural, single in PLURAL_WORDS.items():
            out = F.when(w == F.lit(plural), F.lit(single)).otherwise(out)
        return out

    return F.array_join(F.transform(words, singular), " ")


def normalise_key(c, drop: str | None = None) -> Column:
    """Join key of a free-typed name: optional literal removed everywhere,
    upper-cased, blanks trimmed at both ends."""
    s = _col(c)
    if drop:
        s = F.replace(s, F.lit(drop), F.lit(""))
    return F.trim(F.upper(s))


def first_chars(c, n: int = 6) -> Column:
    """The first ``n`` characters (all if shorter; null stays null)."""
    return F.substring(_col(c), 1, n)
