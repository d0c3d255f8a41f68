"""Validity of JSON text kept as a string, and typed access to its values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Only what the JSON standard allows; a name may occur twice in an object.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(c) -> Column:
    """True when the text is exactly one well-formed JSON object. Null text is not an object.

    Spark's JSON readers stop after the first complete value and ignore what
    follows, so validity alone does not prove the text is a single value.
    Wrapping the text once as an array element and once as an object member
    closes that gap: trailing text after the first value would have to start
    with ']' to keep the array to one element and with '}' or ',' to keep the
    object valid, which cannot both hold.
    """
    s = F.col(c) if isinstance(c, str) else c
    strict = F.from_json(s, "map<string,string>", _STRICT).isNotNull()
    one_element = F.json_array_length(F.concat(F.lit("["), s, F.lit("]"))) == 1
    as_member = F.json_object_keys(F.concat(F.lit('{"k":'), s, F.lit("}"))).isNotNull()
    return F.coalesce(strict & one_element & as_member, F.lit(False))


def mark_strings(c) -> Column:
    """Well-formed JSON text in which every string, names included, begins with ``~``.

    Spark reads the number 5 and the string "5" alike into a text column; after this step the string is
    ``~5``, and an object inside a string does not look like an object.
    """
    s = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(s, r'"((?:[^"\\]|\\.)*+)"', '"~$1"')


def json_values(c, ddl: str) -> Column:
    """The named values of a JSON object; what has another type than declared is null."""
    return F.from_json(F.col(c) if isinstance(c, str) else c, ddl, _STRICT)


def json_amount(c, name: str) -> Column:
    """The number under a name of a JSON object as DECIMAL(18,2); null when it is missing, no number or would
    have to be rounded."""
    exact, about = (json_values(mark_strings(c), f"`~{name}` {kind}")[f"~{name}"] for kind in ("DECIMAL(38,20)", "DOUBLE"))
    amount = exact.try_cast("decimal(18,2)")
    return F.when((exact == amount) & (about == amount.cast("double")), amount)
