"""Column functions against plain-Python statements of the same rules, on
generated text (one Spark job per batch of generated values)."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillpoint.functions.json_text import is_json_object
from tillpoint.functions.names import canonical_category

PLURALS = {"ROLLS": "ROLL", "ORDERS": "ORDER", "SIDES": "SIDE"}


def canonical_in_python(name: str) -> str:
    s = name.upper().replace("SALES -", "").replace("SALES", "").strip(" ")
    s = s.replace("SIDE ORDERS", "SIDE ORDER").replace("-", " ")
    return " ".join(PLURALS.get(w, w) for w in s.split(" ") if w)


PIECES = st.sampled_from(["SALES", "Sales", "sales", " - ", "-", " ", "  ", "SIDE", "Side", "ORDERS", "orders",
                          "ROLLS", "Rolls", "SIDES", "Grill", "NOODLE", "x", "SALES -", "SALES-"])
NAMES = st.lists(PIECES, min_size=0, max_size=8).map("".join)
SLOW = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(st.lists(NAMES, min_size=50, max_size=200))
def test_canonical_names_follow_the_rule(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n STRING")
    got = {r.n: r.c for r in df.select("n", canonical_category("n").alias("c")).collect()}
    assert got == {n: canonical_in_python(n) for n in names}


def is_object_in_python(text):
    if text is None:
        return False
    try:
        value = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return False
    return isinstance(value, dict)


SCALARS = st.one_of(st.integers(-10**6, 10**6), st.booleans(), st.none(),
                    st.text(alphabet="abc xyz", max_size=5))
VALUES = st.recursive(SCALARS, lambda inner: st.lists(inner, max_size=3) | st.dictionaries(
    st.text(alphabet="abcd", min_size=1, max_size=3), inner, max_size=3), max_leaves=8)
DOCS = st.dictionaries(st.text(alphabet="abcd", min_size=1, max_size=3), VALUES, max_size=4).map(json.dumps)
MUTATED = st.tuples(DOCS, st.sampled_from(["", "cut", "tail", "twice", "array", "pad"])).map(
    lambda p: {"": p[0], "cut": p[0][: max(1, len(p[0]) // 2)], "tail": p[0] + " x", "twice": p[0] + p[0],
               "array": f"[{p[0]}]", "pad": f"  {p[0]}\n"}[p[1]])


@SLOW
@given(st.lists(st.one_of(DOCS, MUTATED, VALUES.map(json.dumps)), min_size=50, max_size=150))
def test_json_object_check_follows_a_strict_parser(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "p STRING")
    got = {r.p: r.ok for r in df.select("p", is_json_object("p").alias("ok")).collect()}
    assert got == {t: is_object_in_python(t) for t in texts}
