"""Hard negatives for anchors of an embedding table, found through segment summaries.

A vector's summary holds, for each of its segments, the mean and the deviation around it. For two vectors the
product of the means, plus or minus the product of the deviations, bounds the segment's part of their inner
product. Pairs whose bounds miss the wanted range go after a look at a few long segments, others after a look
at more and shorter ones; only those left are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.session import work_root

#: Segments of a vector at each step.
SEGMENTS = (4, 16)
#: Anchors that are searched for in one pass over the rows; their vectors go to every task.
BLOCK = 8192
#: Pairs that a task looks at in one go.
PAIRS = 2_000_000
#: The range of exact scores; those beyond become its ends.
LIMIT = 1 << 56


def quantised(embedding: pa.Array, scale: float, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are whole (no missing or non-finite component), and all as rows of floor(scale * component).

    Short vectors are filled up with zeros, and what exceeds ``width`` is left out.
    """
    lengths = embedding.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = embedding.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    whole = ~embedding.is_null().to_numpy(zero_copy_only=False)
    finite = np.isfinite(values)
    whole[row[~finite]] = False
    width = int(lengths.max(initial=0)) if width is None else width
    inside = finite & (column < width)
    matrix = np.zeros((len(lengths), width))
    matrix[row[inside], column[inside]] = np.floor(scale * values[inside])
    return whole, matrix


def summaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each number of segments the means and deviations, each times the root of the segment's length."""
    found = []
    for segments in SEGMENTS:
        starts = np.unique(np.arange(segments) * vectors.shape[1] // segments)
        sizes = np.diff([*starts, vectors.shape[1]])
        means = np.add.reduceat(vectors, starts, axis=1) / sizes
        rest = vectors - np.repeat(means, sizes, axis=1)
        found.append((means * np.sqrt(sizes), np.sqrt(np.add.reduceat(rest * rest, starts, axis=1))))
    return found


def scored_pairs(rows: np.ndarray, anchors: np.ndarray, anchor_summaries: list, wanted: np.ndarray,
                 low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, anchor and exact score of all ``wanted`` pairs, but for some outside the anchor's ``low`` to ``high``."""
    for (mean, spread), (anchor_mean, anchor_spread) in zip(summaries(rows), anchor_summaries):
        some = np.ix_(wanted.any(axis=1), wanted.any(axis=0))
        centre, reach = mean[some[0][:, 0]] @ anchor_mean[some[1][0]].T, spread[some[0][:, 0]] @ anchor_spread[some[1][0]].T
        reach += 1e-9 * (1 + abs(centre) + reach)  # for rounding
        wanted[some] &= (centre + reach >= low[some[1][0]]) & (centre - reach <= high[some[1][0]])
    row, anchor = np.flatnonzero(wanted.any(axis=1)), np.flatnonzero(wanted.any(axis=0))
    at_row, at_anchor = np.nonzero(wanted[np.ix_(row, anchor)])
    exact = rows[row] @ anchors[anchor].T  # whole numbers: exact up to 2 ** 53
    return row[at_row], anchor[at_anchor], np.clip(exact[at_row, at_anchor], -LIMIT, LIMIT).astype(np.int64)


def first_of_each(group: np.ndarray, score: np.ndarray, vec_id: np.ndarray, n: int) -> list[np.ndarray]:
    """The ``n`` best entries of each group: high scores first, then small ids; repeats count once."""
    order = np.lexsort((vec_id, -score, group))
    group, score, vec_id = group[order], score[order], vec_id[order]
    new = np.ones(len(group), bool)
    new[1:] = (group[1:] != group[:-1]) | (score[1:] != score[:-1]) | (vec_id[1:] != vec_id[:-1])
    group, score, vec_id = group[new], score[new], vec_id[new]
    rank = np.arange(len(group)) - np.searchsorted(group, group)
    return [x[rank < n] for x in (group, score, vec_id)]


def _search(block, scale: float, n: int, percent: int):
    """The task that finds each anchor's ``n`` best rows of its own label, or, once the positives are known,
    each positive's ``n`` best rows of other labels with a score from ``percent`` % of the positive's up to it."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, anchors, owner, positive_score = block.value
        summary = summaries(anchors)
        groups = len(ids) if owner is None else len(owner)
        floor = np.full(groups, -np.inf) if owner is None else np.where(positive_score < 0, np.inf, positive_score / 100 * percent)
        high = np.full(len(ids), np.inf)
        if owner is not None:
            high[:] = -np.inf
            np.maximum.at(high, owner, np.where(positive_score < LIMIT, positive_score, np.inf))
            first, last = np.searchsorted(owner, np.arange(len(ids))), np.searchsorted(owner, np.arange(len(ids)), "right")
        best = [np.empty(0, np.int64)] * 3
        step = max(1, PAIRS // len(ids))
        for batch in batches:
            whole, vectors = quantised(batch.column("embedding"), scale, anchors.shape[1])
            vec_id, label = (batch.column(c).to_numpy(zero_copy_only=False)[whole] for c in ("vec_id", "label"))
            vectors = vectors[whole]
            for at in range(0, len(vec_id), step):
                part = slice(at, at + step)
                same = label[part, None] == labels
                wanted = same & (vec_id[part, None] != ids) if owner is None else ~same
                low = floor
                if owner is not None:
                    low = np.full(len(ids), np.inf)
                    np.minimum.at(low, owner, floor)
                row, group, score = scored_pairs(vectors[part], anchors, summary, wanted, low, high)
                if owner is not None:  # one entry for each positive of the anchor
                    times = (last - first)[group]
                    start = np.cumsum(times) - times
                    group = np.repeat(first[group] - start, times) + np.arange(times.sum())
                    row, score = np.repeat(row, times), np.repeat(score, times)
                    fits = (score <= positive_score[group]) & (100 * score >= percent * positive_score[group])
                    row, group, score = row[fits], group[fits], score[fits]
                best = first_of_each(*[np.concatenate(x) for x in zip(best, (group, score, vec_id[part][row]))], n)
                full = np.flatnonzero(np.bincount(best[0], minlength=groups) == n)
                floor[full] = np.maximum(floor[full], best[1][np.searchsorted(best[0], full, "right") - 1])
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in best], ["at", "score", "vec_id"])

    return search


def _best(rows: DataFrame, block, scale: float, n: int, percent: int) -> DataFrame:
    found = rows.mapInArrow(_search(block, scale, n, percent), "at long, score long, vec_id long").distinct()
    order = Window.partitionBy("at").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: float = 256) -> DataFrame:
    """Hard negatives from ``rows`` (``vec_id``, ``label``, ``embedding``): for each anchor and each of its
    best ``positives`` of the same label, the best ``negatives`` of other labels that score at most as high as
    the positive and at least ``percent`` % as high.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.
    A score is the inner product of the vectors, whose components become floor(scale * component) first, so
    that equal scores are exactly equal; ties go to the smaller id. Rows without a label or id, or with a
    missing or non-finite component, take no part; a repeated row counts once. A positive with a negative
    score has no negatives.

    Anchors are searched for in blocks of bounded size. Each block takes two passes over the rows, one for the
    positives and one for the negatives, and its result is written before the next block starts.
    """
    spark = rows.sparkSession
    work_root(spark)
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").where(
        "vec_id is not null and label is not null and embedding is not null")
    anchors = rows.where(is_anchor).distinct().checkpoint()
    blocks = max(1, -(-anchors.count() // BLOCK))
    results = []
    for number in range(blocks):
        table = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).orderBy("vec_id").toArrow()
        whole, vectors = quantised(table["embedding"].combine_chunks(), scale)
        if not whole.any() or not vectors.shape[1]:
            continue
        ids, labels = (table[c].to_numpy()[whole] for c in ("vec_id", "label"))
        known = (ids, labels, vectors[whole])
        block = spark.sparkContext.broadcast((*known, None, None))
        found = _best(rows, block, scale, positives, percent).orderBy("at", "rank").toArrow()
        owner, score, positive = (found[c].to_numpy() for c in ("at", "score", "vec_id"))
        if not len(owner):
            continue
        block = spark.sparkContext.broadcast((*known, owner, score))
        pairs = spark.createDataFrame(pa.table({"at": np.arange(len(owner)), "anchor_id": ids[owner], "positive_id": positive,
                                                "positive_score": score}))
        results.append(_best(rows, block, scale, negatives, percent).join(F.broadcast(pairs), "at").select(
            "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).checkpoint())
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    all_results = spark.createDataFrame([], schema)
    for result in results:
        all_results = all_results.union(result)
    return all_results
