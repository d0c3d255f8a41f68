"""Near-duplicate detection: min-max hashing finds the candidates, full shingle sets confirm them.

Every permutation of the shingle hashes gives two signature values, its minimum and its maximum, so a
signature takes half the hash evaluations of plain MinHash. Texts that agree on a band of the signature
share a bucket. Inside a bucket all shingle sets are compared exactly, with one matrix product, and only a
spanning star of each linked set of texts leaves the task.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.components import connected_components
from tillpoint.llm.texts import per_text, spaced_words
from tillpoint.session import work_root

#: Signature values in a band.
BAND_ROWS = 6
#: Chance that two texts exactly at the threshold share no band.
MISS = 1e-6
#: A bucket with more texts, or more shingles, than this is compared in blocks.
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 4_000_000
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words; a shorter text is one run, and a text
    without words has none."""
    words = spaced_words(text or b"")
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = hashes[:len(words) - size + 1]
    for step in range(1, size):
        runs = runs * _MIX[step % 3]
        runs = (runs ^ (runs >> np.uint64(31))) + hashes[step:len(words) - size + 1 + step]
    runs = runs * _MIX[0]
    return np.unique(runs ^ (runs >> np.uint64(32)))


def band_count(percent: int) -> int:
    """Bands (an even number) so that texts at the threshold miss each other with a chance below ``MISS``."""
    bands = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))
    return bands + bands % 2


@lru_cache(maxsize=4)
def _permutations(n: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(20_240_611)
    factors = random.integers(0, 1 << 63, (n, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return factors, random.integers(0, 1 << 63, (n, 1), dtype=np.uint64)


def band_keys(shingles: np.ndarray, bands: int) -> list[int]:
    """One signed 64-bit key per band of the min-max signature."""
    factors, shifts = _permutations(bands * BAND_ROWS // 2)
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(len(factors), np.uint64)
    for at in range(0, len(shingles), 1024):
        permuted = shingles[at:at + 1024] * factors + shifts
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    signature = np.concatenate((low, high)).tobytes()
    width = BAND_ROWS * 8
    keys = [xxhash.xxh3_64_intdigest(signature[b * width:(b + 1) * width], seed=b) for b in range(bands)]
    return np.array(keys, np.uint64).astype(np.int64).tolist()


def _sketch(size: int, bands: int):
    def sketch(text: bytes | None) -> tuple:
        shingles = shingle_set(text, size)
        if not len(shingles):
            return None, 0, None
        return xxhash.xxh3_128_digest(shingles.tobytes()), len(shingles), band_keys(shingles, bands)

    return per_text("set_key binary, n_shingles long, bands array<long>", sketch)


def linked_stars(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """(member, first member) for every set that is linked, directly or through others, to an earlier one.

    Two sets are linked when 100 * intersection >= ``percent`` * union. Shingles of a single set cannot
    count towards an intersection and are left out of the product.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for at in range(0, int(shared.sum()), width):
        begin, end = np.searchsorted(column, (at, at + width))
        member = np.zeros((len(sets), min(width, int(shared.sum()) - at)), np.float32)
        member[row[begin:end], column[begin:end] - at] = 1
        common += member @ member.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    stars, free = [], np.ones(len(sets), bool)
    for first in range(len(sets)):
        if free[first]:
            reached = np.zeros(len(sets), bool)
            reached[first] = True
            edge = reached
            while edge.any():
                edge = linked[edge].any(axis=0) & ~reached
                reached = reached | edge
            free &= ~reached
            stars += [(int(other), first) for other in np.flatnonzero(reached) if other != first]
    return stars


def _compare_bucket(percent: int):
    def compare(bucket: pa.Table) -> pa.Table:
        keys = bucket["set_key"].to_pylist()
        stars = linked_stars([np.frombuffer(s, np.uint64) for s in bucket["shingles"].to_pylist()], percent)
        return pa.table({"a": pa.array([keys[a] for a, _ in stars], pa.binary()),
                         "b": pa.array([keys[b] for _, b in stars], pa.binary())})

    return compare


def _links(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join all classes connected through similar pairs sharing a bucket."""
    members = classes.select("set_key", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_key")).alias("who"), F.sum("n_shingles").alias("shingles"))
    # close copies share many buckets with the same members: one of them is enough
    chosen = buckets.where("n > 1").groupBy("n", "who").agg(
        F.min("bucket").alias("bucket"), F.max("shingles").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    candidates = members.join(chosen.select("bucket", blocks.alias("blocks")), "bucket").select(
        "bucket", "blocks", "set_key").checkpoint()

    sources = candidates.select("set_key").distinct().join(classes.select("set_key", "source"), "set_key").select(
        "set_key", "source.row_key")
    texts = docs.select("text", row_key().alias("row_key"))
    shingles = per_text("shingles binary", lambda text: (shingle_set(text, size).tobytes(),))
    sets = (texts.join(sources, "row_key")
            .select("set_key", shingles("text").alias("found")).select("set_key", "found.shingles")
            .dropDuplicates(["set_key"]))

    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != own) | (F.col("blocks") == 1))
    return (candidates.join(sets, "set_key").withColumn("other", F.explode(others))
            .select("bucket", F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high"),
                    "set_key", "shingles")
            .groupBy("bucket", "low", "high").applyInArrow(_compare_bucket(percent), "a binary, b binary"))


def row_key() -> Column:
    """The digest of a row's ``doc_id`` and ``text``, by which it is found again."""
    known = [F.coalesce(F.col(name).cast("string"), F.lit("\0")) for name in ("doc_id", "text")]
    return F.unhex(F.md5(F.concat_ws("\n", *known).cast("binary")))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``row_key``, ``n_shingles``, ``component``, ``component_id`` and ``kept`` for every row
    of ``docs`` (``doc_id``, ``text``).

    Texts are linked when their sets of ``size``-word shingles have at least ``percent`` % of their union in
    common. ``component_id`` is the smallest id in the row's component, and the row with that id is kept.
    A text without words is linked with nothing and stays. Equal shingle sets are compared once, however
    many rows have them.
    """
    work_root(docs.sparkSession)
    rows = docs.select("doc_id", row_key().alias("row_key"), _sketch(size, band_count(percent))("text").alias("s"))
    rows = rows.select("doc_id", "row_key", "s.*").checkpoint()
    classes = rows.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.max("n_shingles").alias("n_shingles"),
        F.min(F.struct("doc_id", "row_key")).alias("source"), F.max("bands").alias("bands")).checkpoint()

    components = connected_components(_links(docs, classes, size, percent)).withColumnRenamed("node", "set_key")
    linked = classes.select("set_key", "first_id").join(components, "set_key")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(smallest, "component").select("set_key", "component", "component_id")
    copied = classes.where("copies > 1").select("set_key", F.col("set_key").alias("component"), F.col("first_id").alias("component_id"))
    groups = copied.join(linked, "set_key", "left_anti").union(linked)
    found = rows.select("doc_id", "row_key", "set_key", "n_shingles").join(groups, "set_key", "left")
    return found.select(
        "doc_id", "row_key", "n_shingles", F.coalesce("component", "set_key").alias("component"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_per_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, and of several such rows in one group a single
    one. Rows that repeat both id and text count once, also without words."""
    rows = near_duplicates(docs, size, percent).select("row_key", "component", "n_shingles", "kept").checkpoint()
    kept = rows.where("kept and n_shingles > 0")
    stays = kept.groupBy("component").agg(F.min("row_key").alias("stays"), F.max("row_key").alias("last"))
    surplus = kept.join(stays.where("stays != last"), "component").where("row_key != stays")
    gone = rows.where("not kept").select("row_key").union(surplus.select("row_key"))
    # both steps need the rows of a key together, so the texts are shuffled once
    single = docs.withColumn("_key", row_key()).dropDuplicates(["_key"])
    return single.join(gone.select(F.col("row_key").alias("_key")), "_key", "left_anti").select(docs.columns)


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of a folder's documents: three-word shingles, 85 % in common."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs, size=3, percent=85).select("doc_id", "n_shingles", "component_id", "kept")
