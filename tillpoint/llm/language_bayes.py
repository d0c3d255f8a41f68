"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training sums n-gram counts by language over all labelled texts; the log-probability matrix
(``BUCKETS`` rows, one column per language) goes to every task, which scores its texts in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.texts import bound_batches, per_batch
from tillpoint.session import work_root

BUCKETS = 1 << 14
ORDERS = (1, 2, 3)
UNKNOWN = "und"
#: More languages than this point to a column that holds something else.
MAX_LANGUAGES = 1000
#: Cells (different buckets of some texts, times languages) that are scored at once.
CELLS = 1 << 21


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> np.ndarray | None:
    """How many character n-grams of the text's words fall into each bucket; None without letters.

    Letters are lower-cased, and each run of other characters counts as one blank.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, 32)
    after_letter = np.concatenate(([True], letter[:-1]))
    codes = np.concatenate(([32], codes[letter | after_letter], [32])).astype(np.uint32)
    counts, key = np.zeros(BUCKETS, np.int64), np.zeros(len(codes), np.uint32)
    for order in range(1, max(ORDERS) + 1):
        key = key[:len(codes) - order + 1] * np.uint32(0x01000193) + codes[order - 1:] + np.uint32(order)
        if order in ORDERS:
            counts += np.bincount((key * np.uint32(0x9E3779B1)) >> np.uint32(18), minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and the log probability of each bucket and the prior for each of them."""

    languages: list[str]
    log_probability: np.ndarray
    log_prior: np.ndarray

    def predict(self, texts: list[bytes | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its posterior probability; ``und`` and 0 without letters."""
        langs, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        rows, buckets, counts, cells = [], [], [], 0
        for row, text in enumerate(texts):
            grams = gram_counts(text.decode()) if text and self.languages else None
            if grams is not None:
                used = np.flatnonzero(grams)
                rows.append(row)
                buckets.append(used)
                counts.append(grams[used])
                cells += len(used) * len(self.languages)
            if rows and (cells >= CELLS or row == len(texts) - 1):
                for at, share in zip(rows, self._shares(buckets, counts)):
                    best = int(share.argmax())
                    langs[at], scores[at] = self.languages[best], float(share[best])
                rows, buckets, counts, cells = [], [], [], 0
        return langs, scores

    def _shares(self, buckets: list[np.ndarray], counts: list[np.ndarray]) -> np.ndarray:
        """Posterior probabilities, one row per text: a sparse matrix of counts times the log probabilities."""
        starts = np.cumsum([0, *map(len, buckets[:-1])])
        terms = self.log_probability[np.concatenate(buckets)] * np.concatenate(counts)[:, None].astype(np.float64)
        total = self.log_prior + np.add.reduceat(terms, starts, axis=0)
        share = np.exp(total - total.max(axis=1, keepdims=True))
        return share / share.sum(axis=1, keepdims=True)

    def column(self, text: Column | str) -> Column:
        """Struct column (``lang``, ``score``) for a text column."""
        return per_batch("lang string, score double", self.predict)(text)


def _count_grams(batches):
    """Sums over one partition: (language, bucket, count), with bucket -1 for the texts."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in ((lang.as_py(), text.as_py()) for lang, text in zip(*batch.columns)):
            counts = sums.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
            counts[0] += 1
            if (grams := gram_counts(text)) is not None:
                counts[1:] += grams
    for lang, counts in sums.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used - 1, pa.int32()), pa.array(counts[used])],
            names=["lang", "bucket", "n"])


def train(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Fits the model to all rows of ``labelled`` (``lang``, ``text``) that have both.

    Only sums by language and bucket reach the driver. Without labelled rows the model knows no
    language and answers ``und``.
    """
    bound_batches(labelled.sparkSession)
    work_root(labelled.sparkSession)
    rows = labelled.select("lang", "text").dropna()
    sums = rows.mapInArrow(_count_grams, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).checkpoint()
    if sums.where("bucket = -1").count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    found = sums.toArrow()
    languages = sorted(set(found["lang"].to_pylist()))
    counts = np.zeros((BUCKETS + 1, len(languages)))
    place = {lang: i for i, lang in enumerate(languages)}
    counts[found["bucket"].to_numpy() + 1, [place[x] for x in found["lang"].to_pylist()]] = found["n"].to_numpy()
    grams = counts[1:] + smoothing
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32),
                         np.log(counts[0] / max(counts[0].sum(), 1)))


def held_out(doc_id: Column) -> Column:
    """The quarter of documents kept out of training, by a checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` for every document (``doc_id``, ``text``,
    ``lang``), by a model trained on those that are not held out."""
    model = train(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.column("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document of a folder's table."""
    return identify_languages(spark.read.parquet(f"{folder}/documents.parquet"))
