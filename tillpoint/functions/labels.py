"""Display labels and formatted numbers as native column expressions.

Reports return numbers; these helpers serve exports and screens that want
text. Rounding happens with ``bround`` (half to even) before formatting, so
a formatted value agrees with the rounded number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_amount(c, currency: str = "", digits: int = 0) -> Column:
    """Thousands-separated amount, optionally prefixed with a currency code."""
    text = F.format_number(F.bround(_col(c).cast("decimal(38,10)"), digits), digits)
    return F.concat(F.lit(f"{currency} "), text) if currency else text


def format_percent(c, digits: int = 1) -> Column:
    """A percentage with ``digits`` decimals and a percent sign."""
    return F.concat(F.format_number(F.bround(_col(c).cast("decimal(38,10)"), digits), digits), F.lit("%"))


def parse_amount(c) -> Column:
    """The number inside formatted text ("PKR 1,234" -> 1234); null when none."""
    cleaned = F.regexp_replace(_col(c), r"[^0-9.\-]", "")
    return F.when(cleaned != "", cleaned).cast("decimal(38,2)")


def id_label(name, ident) -> Column:
    """``name (ID: n)`` as shown in pick lists."""
    return F.concat(_col(name), F.lit(" (ID: "), _col(ident).cast("string"), F.lit(")"))


def id_from_label(label) -> Column:
    """The id of an ``name (ID: n)`` label; null when the label has none."""
    found = F.regexp_extract(_col(label), r"\(ID: (\d+)\)\s*$", 1)
    return F.when(found != "", found.cast("bigint"))


def name_or_id(name, ident) -> Column:
    """The name, or ``ID: n`` when the name is missing."""
    return F.coalesce(_col(name), F.concat(F.lit("ID: "), _col(ident).cast("string")))


def names_in_label(label, first: str, second: str) -> list[Column]:
    """The two names of a label such as ``name - place (Target: 5)``: what stands before the first `` - ``, and
    what follows up to the next `` - `` or `` (``."""
    parts = F.split(_col(label), " - ", 2)
    rest = F.coalesce(F.get(parts, F.lit(1)), F.lit(""))
    return [parts[0].alias(first), F.split(rest, r" - | \(", 2)[0].alias(second)]


def amount_from_text(c, currency: str = "PKR") -> Column:
    """The number written as text, with or without the currency, thousands commas and outer blanks; null when
    the rest is no number."""
    plain = F.trim(F.replace(F.replace(_col(c), F.lit(currency), F.lit("")), F.lit(","), F.lit("")))
    return plain.try_cast("decimal(18,2)")
