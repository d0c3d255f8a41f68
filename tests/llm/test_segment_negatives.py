"""Hard negatives equal those of a plain search through all pairs; all vectors are made up."""

import math
import random

from pyspark.sql import functions as F

from tillpoint.llm import segment_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank int, score long"


def by_all_pairs(rows, positives, negatives, percent):
    usable = {(i, label, tuple(math.floor(256 * x) for x in e)) for i, label, e, *_ in rows
              if i is not None and label is not None and e is not None
              and all(x is not None and math.isfinite(x) for x in e)}
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    found = []
    for a in usable:
        if a[0] % 5:
            continue
        ranked = sorted((-score(a, b), b[0], b[1]) for b in usable)
        for minus, positive, _ in [r for r in ranked if r[2] == a[1] and r[1] != a[0]][:positives]:
            fits = [r for r in ranked if r[2] != a[1] and -percent * minus <= -100 * r[0] <= -100 * minus]
            found += [(a[0], positive, n + 1, r[1], -minus, -r[0]) for n, r in enumerate(fits[:negatives])]
    return sorted(found)


def test_equals_a_search_through_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(segment_negatives, "BLOCK", 20)  # several passes
    chance = random.Random(3)
    centres = [[chance.gauss(0, 0.2) for _ in range(20)] for _ in range(4)]
    rows = [(i, chance.randrange(5), [c + chance.gauss(0, 0.05) for c in chance.choice(centres)], 1, 2) for i in range(300)]
    rows += [(300 + i, i % 3, rows[0][2], 1, 2) for i in range(60)]  # one very common vector
    rows += rows[:30]  # repeated rows
    rows += [(1000, None, centres[0], 1, 2), (1005, 1, None, 1, 2), (1010, 1, [None] * 20, 1, 2),
             (1015, 1, [math.nan] * 20, 1, 2), (1020, 1, [math.inf] * 20, 1, 2), (1025, 1, [], 1, 2),
             (1030, 1, centres[1][:7], 1, 2), (None, 1, centres[0], 1, 2)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = segment_negatives.hard_negatives(frame, F.col("vec_id") % 5 == 0, positives=3, negatives=4)
    want = by_all_pairs(rows, 3, 4, 80)
    assert len(want) > 200 and sorted(map(tuple, got.collect())) == want


def test_no_rows_no_anchors_and_huge_components(spark):
    rows = [(1, 1, [3e38, 3e38], 0, 0), (2, 1, [3e38, 1.0], 0, 0), (3, 2, [3e38, 2.0], 0, 0)]
    frame = spark.createDataFrame(rows, SCHEMA)
    mined = segment_negatives.hard_negatives
    assert mined(frame.limit(0), F.lit(True)).collect() == []
    assert mined(frame, F.col("vec_id") > 5).collect() == []
    assert mined(frame, F.lit(True)).count() > 0
