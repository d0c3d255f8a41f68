"""Document fingerprints from the terms that are neither common nor rare (I-Match).

Only terms whose inverse document frequency lies in a band count. The distinct ones are sorted, and a
fingerprint holds one hash for each of several random subsets of that lexicon. An edit changes only the
hashes of the subsets that hold an edited term, so the share of equal hashes tells how alike two texts are.
Spark functions do all of it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Inverse document frequencies ln(documents / documents with the term) of the lexicon: 10 % to 0.1 % of them.
IDF_BAND = (2.3, 6.91)
#: Bits of the lexicon. The band's upper end bounds the lexicon to about 1000 times the mean number of terms
#: of a text, whatever the number of texts.
LEXICON_BITS = 1 << 22
#: The lexicon is dealt out to 64 subsets, which tell short texts apart, and one term in SPARSE once more to
#: 64 small subsets, of which long texts have some that an edit leaves alone.
SPARSE = 16
_NOT_A_TERM = r"[^\p{L}\p{M}\p{N}]+"
_EMPTY = 42  # xxhash64 of an empty array


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def _long_array(numbers: list[int]) -> Column:
    return F.from_json(F.lit(str(numbers)), "array<bigint>")


def term_hashes(text: Column) -> Column:
    """The distinct terms of a text as numbers: runs of letters, marks and digits, in lower case."""
    hashes = F.transform(F.split(F.lower(text), _NOT_A_TERM), lambda term: F.xxhash64(term))
    return F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))


def lexicon(docs: DataFrame, band: tuple[float, float] = IDF_BAND) -> Column:
    """The terms of ``docs`` (``text``) in the band, as a bit set of fixed size.

    A term outside the band that shares its bit with one inside counts as inside, in every text alike.
    """
    total = docs.count()
    rarest, commonest = (total * math.exp(-idf) for idf in reversed(band))
    terms = docs.select(F.explode(term_hashes(F.col("text"))).alias("term")).groupBy("term").count()
    place = F.pmod("term", F.lit(LEXICON_BITS))
    words = (terms.where(F.col("count").between(rarest, commonest))
             .select(F.shiftright(place, 6).alias("at"), F.expr("shiftleft(1L, cast(term & 63 as int))").alias("bit"))
             .groupBy("at").agg(F.bit_or("bit").alias("bits")))
    bits = [0] * (LEXICON_BITS // 64)
    for word in words.collect():  # at most LEXICON_BITS / 64 rows
        bits[word["at"]] = word["bits"]
    return _long_array(bits)


def subset_hashes(text: Column, known: Column) -> Column:
    """One 15-bit hash per lexicon subset, over the sorted terms of the text that it holds.

    A text without a term of the lexicon goes by all its terms, and one without any term by itself.
    """
    def listed(term: Column) -> Column:
        return F.getbit(known[F.shiftright(F.pmod(term, F.lit(LEXICON_BITS)), 6).cast("int")],
                        term.bitwiseAND(F.lit(63)).cast("int")) == 1

    def used(terms: Column) -> Column:
        return _let(F.filter(terms, listed), lambda found: F.when(F.size(found) > 0, found).when(
            F.size(terms) > 0, terms).otherwise(F.array(F.xxhash64(text))))

    def split(terms: Column, bit: int, then) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(7)), lambda k: _let(
            F.filter(terms, lambda term: F.shiftright(term, bit).bitwiseAND(F.lit(7)) == k), then)))

    def hashes(terms: Column, bit: int) -> Column:  # eight times eight subsets
        return split(terms, bit, lambda some: split(some, bit + 3, lambda subset: F.array(
            F.xxhash64(subset).bitwiseAND(F.lit(0x7FFF)).cast("smallint"))))

    def few(terms: Column) -> Column:  # one term in SPARSE
        return F.filter(terms, lambda term: F.shiftright(term, 30).bitwiseAND(F.lit(SPARSE - 1)) == 0)

    return _let(F.array_sort(_let(term_hashes(text), used)), lambda terms: F.concat(
        hashes(terms, 24), _let(few(terms), lambda some: hashes(some, 34))))


def likeness(one: Column, other: Column) -> Column:
    """The share of equal hashes among the subsets that hold a term of either text, from 0 to 1."""
    pairs = F.filter(F.arrays_zip(one.alias("a"), other.alias("b")), lambda p: (p["a"] != _EMPTY) | (p["b"] != _EMPTY))
    equal = _let(pairs, lambda some: F.size(F.filter(some, lambda p: p["a"] == p["b"])) / F.size(some))
    return F.when(one == other, F.lit(1.0)).otherwise(equal)


def printed(hashes: Column) -> Column:
    """Four hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h.cast("long")), 4, "0")), "")


def fingerprints(docs: DataFrame, versions: Sequence[str] = ()) -> DataFrame:
    """The columns of ``docs`` (``doc_id``, ``text``) other than the texts, with ``fingerprint``, and for every
    further text column named in ``versions`` its own ``<version>_fingerprint`` and ``near_<version>``, its
    likeness to ``text``.

    The lexicon comes from ``text``. A missing text counts as empty. Equal texts have equal fingerprints; texts
    without any term are alike only if they are equal.
    """
    known, texts = lexicon(docs), ["text", *versions]
    hashed = docs.withColumns({f"_{t}": subset_hashes(F.coalesce(t, F.lit("")), known) for t in texts}).drop(*texts)
    found = hashed.withColumn("fingerprint", printed(F.col("_text"))).withColumns(
        {f"{v}_fingerprint": printed(F.col(f"_{v}")) for v in versions}
        | {f"near_{v}": likeness(F.col("_text"), F.col(f"_{v}")) for v in versions})
    return found.drop(*[f"_{t}" for t in texts])
