"""Fingerprints over a lexicon of terms that are neither common nor rare; all texts are made up."""

import json
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from llm_rows import ODD, docs, prose
from tillpoint.llm.lexicon_fingerprint import LEXICON_BITS, fingerprints, lexicon


def found(frame, versions=()):
    return {r.doc_id: r for r in fingerprints(frame, versions).collect()}


def test_lexicon_holds_the_terms_of_the_band(spark):
    texts = [" ".join(["always", f"pair{i // 2}", f"ten{i // 10}", f"Once{i}"]) for i in range(100)]
    bits = spark.range(1).select(lexicon(docs(spark, enumerate(texts)), band=(2.0, 4.0)).alias("b")).first().b
    shares = Counter(term for text in texts for term in set(re.findall(r"\w+", text.lower())))
    for term, n in shares.items():
        place = xxhash.xxh64_intdigest(term.encode(), seed=42) % LEXICON_BITS
        assert (bits[place // 64] >> place % 64) & 1 == (1.84 <= n <= 13.5), (term, n)


def test_likeness_falls_with_the_edit(spark):
    texts = [prose(i, 300) for i in range(40)]
    one_word = [" ".join(["another", *t[1:]]) for t in texts]
    half = [" ".join(t[:150] + other[:150]) for t, other in zip(texts, texts[1:] + texts[:1])]
    frame = spark.createDataFrame(
        [(i, " ".join(t), " ".join(t), a, b, " ".join(prose(1000 + i, 300))) for i, (t, a, b) in enumerate(zip(texts, one_word, half))],
        "doc_id long, text string, same string, word string, half string, other string")
    rows = found(frame, ["same", "word", "half", "other"]).values()
    mean = {v: sum(r[f"near_{v}"] for r in rows) / len(rows) for v in ("same", "word", "half", "other")}
    assert mean["same"] == 1 and 0.9 < mean["word"] < 1 and 0.08 < mean["half"] < 0.5 and mean["other"] < 0.03
    assert all(r.fingerprint == r.same_fingerprint and 0 <= r.near_half <= 1 for r in rows)


def test_odd_rows_and_extra_columns(spark):
    frame = docs(spark, [*ODD, (7, "!!!"), (8, "???"), (9, "!!!")]).withColumn("version", F.coalesce("text", F.lit("")))
    rows = fingerprints(frame, ["version"]).collect()
    assert len(rows) == len(ODD) + 3 and all(r.near_version == 1 for r in rows)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[7].fingerprint == by_id[9].fingerprint != by_id[8].fingerprint
    assert by_id[1].fingerprint == by_id[2].fingerprint and by_id[1].source == "src"
    assert json.loads(json.dumps(by_id[5].fingerprint)) == by_id[5].fingerprint and len(by_id[5].fingerprint) == 512


def test_no_rows(spark):
    assert found(docs(spark, [])) == {}
