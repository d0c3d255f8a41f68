"""Benchmark decontamination with suffix arrays over the training text.

Each slice of a batch of documents is one shard: its words become numbers of the benchmark's vocabulary, and
the positions at which a benchmark passage can begin are sorted by the words that follow. Every suffix
of the benchmark's items is then found by binary search, which gives all its places in the shard.
"""

from __future__ import annotations

import math
from functools import cached_property, reduce
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.texts import per_batch, plain_words
from tillpoint.session import work_root

WINDOW = 13
#: Benchmark text that one pass over the documents takes along to every task; a byte takes about 20 there.
BLOCK_BYTES = 8_000_000

MATCHES = ("n_words long, hits array<struct<first:long,beyond:long>>, items array<string>, "
           "longest_match long, longest_start long, longest_item string")


class BenchmarkSuffixes:
    """The suffixes of benchmark items that a shard is searched for, as rows of word numbers.

    An item with fewer than ``window`` words is one suffix; items without words have none.
    """

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        rows, lengths, owners, offsets = [np.empty((0, window), np.uint32)], [], [], []
        self.items = sorted({item for item, _ in items})
        place = {item: i for i, item in enumerate(self.items)}
        for item, text in items:
            ids = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in plain_words(text)]
            if not ids:
                continue
            padded = np.array(ids + [0] * (window - len(ids)), np.uint32)
            rows.append(np.lib.stride_tricks.sliding_window_view(padded, window))
            lengths += [min(len(ids), window)] * len(rows[-1])
            owners += [place[item]] * len(rows[-1])
            offsets += range(len(rows[-1]))
        self.rows = np.concatenate(rows)
        self.lengths, self.owners, self.offsets = (np.array(x, np.int64) for x in (lengths, owners, offsets))
        self.starts = np.unique(self._pairs(self.rows[:, 0], self.rows[:, 1]))
        self.lone = np.unique(self.rows[self.lengths == 1, 0])

    def _pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) * (len(self.numbers) + 1) + second

    @staticmethod
    def _keys(rows: np.ndarray) -> np.ndarray:
        """Rows as byte strings whose order is that of the numbers."""
        return np.ascontiguousarray(rows, ">u4").view(f"S{4 * rows.shape[1]}").ravel()

    @cached_property
    def _bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """The smallest and largest key that begins with each suffix; made once in a task, not sent to it."""
        beyond = self.rows.copy()
        beyond[np.arange(self.window) >= self.lengths[:, None]] = 0xFFFFFFFF
        return self._keys(self.rows), self._keys(beyond)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(suffix, position) of every occurrence among the word numbers of a shard, in which 0 stands
        for any word that no item has."""
        padded = np.concatenate((words, np.zeros(self.window, np.int64)))
        begins = np.isin(self._pairs(padded[:len(words)], padded[1:len(words) + 1]), self.starts)
        if len(self.lone):
            begins |= np.isin(words, self.lone)
        places = np.flatnonzero(begins)
        keys = self._keys(padded[places[:, None] + np.arange(self.window)])
        order = np.argsort(keys, kind="stable")
        suffix_array, keys = places[order], keys[order]
        smallest, largest = self._bounds
        low = np.searchsorted(keys, smallest, "left")
        high = np.searchsorted(keys, largest, "right")
        times = high - low
        suffix = np.repeat(np.arange(len(self.rows)), times)
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        return suffix, suffix_array[np.repeat(low, times) + nth]

    def match(self, texts: list[bytes | None]) -> list[list]:
        """The columns of ``MATCHES`` for the texts of one shard.

        ``hits`` holds the matched stretches: the first word and the one after the last.
        """
        sizes, ids = np.zeros(len(texts), np.int64), [np.empty(0, np.int64)]
        for i, text in enumerate(texts):
            words = plain_words(text or b"")
            sizes[i] = len(words)
            ids.append(np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words)))
            ids.append(np.zeros(1, np.int64))  # keeps a match inside its text
        starts = np.cumsum(sizes + 1) - sizes - 1
        hits: list[list[tuple[int, int]]] = [[] for _ in texts]
        items: list[list[str]] = [[] for _ in texts]
        longest: list[tuple] = [(0, None, None)] * len(texts)
        if len(self.rows) and len(texts):
            suffix, place = self.find(np.concatenate(ids))
            text_of = np.searchsorted(starts, place, "right") - 1
            edges = np.zeros(int(sizes.sum()) + len(texts) + 1, np.int64)
            np.add.at(edges, place, 1)
            np.add.at(edges, place + self.lengths[suffix], -1)
            inside = np.diff((np.cumsum(edges) > 0).astype(np.int8), prepend=0)
            for begin, end in zip(np.flatnonzero(inside == 1), np.flatnonzero(inside == -1)):
                i = int(np.searchsorted(starts, begin, "right")) - 1
                hits[i].append((int(begin - starts[i]), int(end - starts[i])))
            for i, item in np.unique(np.stack((text_of, self.owners[suffix]), 1), axis=0):
                items[i].append(self.items[item])
            for i, found in self._longest(suffix, place, text_of):
                longest[i] = (found[0], int(found[1] - starts[i]), self.items[found[2]])
        return [sizes.tolist(), hits, items, *map(list, zip(*longest))] if texts else [[]] * 6

    def _longest(self, suffix: np.ndarray, place: np.ndarray, text_of: np.ndarray):
        """(text, (words, first place, item)) of the longest verbatim match in each matched text:
        windows of one item that follow each other in both texts are one match."""
        if not len(suffix):
            return
        shift = place - self.offsets[suffix]
        order = np.lexsort((place, shift, self.owners[suffix]))
        suffix, place, shift, text_of = suffix[order], place[order], shift[order], text_of[order]
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(self.owners[suffix]) != 0) | (np.diff(shift) != 0) | (np.diff(place) != 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(order)) - 1
        words = place[last] + self.lengths[suffix[last]] - place[first]
        best = np.lexsort((place[first], -words, text_of[first]))
        texts, at = np.unique(text_of[first][best], return_index=True)
        for i, run in zip(texts.tolist(), best[at].tolist()):
            yield i, (int(words[run]), int(place[first[run]]), int(self.owners[suffix[first[run]]]))


def _blocks(benchmark: DataFrame, window: int):
    """The benchmark in blocks of bounded size, each collected when its turn comes, and whether it is the last."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        yield BenchmarkSuffixes([(row.item, row.text.encode()) for row in part.collect()], window), block == blocks - 1


def _union_length(hits: Column) -> Column:
    """Words covered by stretches that may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(
        F.array_sort(hits), start,
        lambda done, hit: F.struct(
            (done["n"] + F.greatest(hit["beyond"] - F.greatest(hit["first"], done["upto"]), F.lit(0))).alias("n"),
            F.greatest(done["upto"], hit["beyond"]).alias("upto")),
        lambda done: done["n"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, least_percent: int = 5) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items``, ``contaminated`` and the longest verbatim match
    (``longest_match`` words from word ``longest_start`` on, of ``longest_item``).

    A word is hit if it lies inside an occurrence of ``window`` consecutive words of an item, or of the
    whole of a shorter item. A document is contaminated when at least ``least_percent`` of its words are
    hit. Missing texts have no words; items without id go by an empty one; of equally long matches the
    first in the document is reported, then that of the smallest item; columns of ``docs`` with these names are
    replaced. A benchmark beyond ``BLOCK_BYTES`` takes one pass per block; the matches of
    each are written, by digest of the text, before the next one starts.
    """
    text_key = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    out, earlier = docs, []
    for suffixes, last in _blocks(benchmark, window):
        match = per_batch(MATCHES, suffixes.match)("text").alias("match")
        if last:
            out = out.select("*", match.alias("_last"))
        else:  # a checkpoint ends the pass, so that no task ever holds two blocks
            work_root(docs.sparkSession)
            earlier.append(docs.select(text_key.alias("_key"), match).where(F.size("match.items") > 0)
                           .groupBy("_key").agg(F.first("match").alias("match")).checkpoint())
    passes = F.array("_last")
    if earlier:
        together = reduce(DataFrame.union, earlier).groupBy("_key").agg(F.collect_list("match").alias("_earlier"))
        out = out.withColumn("_key", text_key).join(together, "_key", "left")
        passes = F.concat(passes, F.coalesce("_earlier", F.array().cast(together.schema["_earlier"].dataType)))
    best = F.array_min(F.transform(passes, lambda p: F.struct(
        (-p["longest_match"]).alias("shortness"), *[p[c].alias(c) for c in ("longest_start", "longest_item")])))
    found = {
        "n_words": F.col("_last.n_words"),
        "n_hit": _union_length(F.flatten(F.transform(passes, lambda p: p["hits"]))),
        "items": F.array_sort(F.array_distinct(F.flatten(F.transform(passes, lambda p: p["items"])))),
        "longest_match": -best["shortness"],
        "longest_start": best["longest_start"],
        "longest_item": best["longest_item"],
    }
    kept = [c for c in docs.columns if c not in found and c != "contaminated"]
    return out.select(*kept, *[value.alias(name) for name, value in found.items()]).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated."""
    found = find_contamination(docs.select(F.struct(*docs.columns).alias("row"), "text"), benchmark)
    return found.where(~F.col("contaminated")).select("row.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder's table with what it shares with the benchmark table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
        "longest_match", "longest_start", "longest_item")
