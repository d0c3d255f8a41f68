"""Quality rules on repetition, and bands of zstandard compression ratios by text length.

Repetitive text compresses far better than prose of its length, random text far worse. Ratios are
taken over the whole text and over its full chunks of ``CHUNK`` bytes, and each is compared with the
limits for its length. The limits follow one smooth curve over all lengths, fitted to texts known to be
good (``fit_limits``).
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.texts import per_text
from tillpoint.session import work_root

CHUNK = 4096
SYMBOLS = "#*$%&|<>"
#: Bytes that zstandard adds to what it cannot compress.
FRAME = 9
#: The logarithms of the ratio and of its variance are sums of these powers of the length in bytes plus ``SHIFT``.
SHIFT, RATIO_POWERS, SPREAD_POWERS = 128, (0, -0.5, -1), (0, -0.5)
#: What is expected of prose before any text is seen: the ratio's terms and its relative spread. It counts as
#: ``USUAL_TEXTS`` texts at every power of two from 8 bytes to 1 MB.
USUAL_RATIO, USUAL_SPREAD, USUAL_TEXTS = (0.95, -9.0, 10.0), 0.15, 0.1
#: Relative error of the curve itself, which matters for texts longer than all good ones.
CURVE_ERROR = 0.01

COUNTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "bytes long, ratio double, chunk_ratios array<double>")


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3)


def _ratio(data: bytes) -> float:
    return len(data) / len(_compressor().compress(data))


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """Words that lie in a window of ``size`` words found at least twice in the text."""
    if len(words) <= size:
        return 0
    number = dict(zip(set(words), count()))
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    windows = ids
    for step in range(1, size):
        windows = windows[:-1] * len(number) + ids[step:]
        if step < size - 1 and len(number) > 2_000_000:  # the next product would leave 64 bits
            windows = np.unique(windows, return_inverse=True)[1]
    ordered = np.sort(windows)
    if not (ordered[1:] == ordered[:-1]).any():
        return 0
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    covered = np.zeros(len(words), bool)
    for step in range(size):
        covered[starts + step] = True
    return int(covered.sum())


def text_counts(text: bytes | None) -> tuple:
    """The values of ``COUNTS`` for one text; a missing text counts as empty."""
    text = text or b""
    words = text.split()
    lines = Counter(line for line in text.split(b"\n") if line.strip()) if b"\n" in text else {}
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(text.count(symbol.encode()) for symbol in SYMBOLS),
        sum(lines.values()) - len(lines),
        repeated_window_words(words),
        len(text),
        _ratio(text) if text else None,
        [_ratio(text[at:at + CHUNK]) for at in range(0, len(text) - CHUNK + 1, CHUNK)],
    )


def _framed(n_bytes: Column, ratio: Column) -> Column:
    """The logarithm of the ratio with the frame counted on both sides; about 0 for random bytes."""
    return F.log(ratio) + F.log1p(F.lit(float(FRAME)) / n_bytes)


@dataclass(frozen=True)
class Limits:
    """The usual ratio by text length, and how many standard deviations of its logarithm are allowed."""

    ratio: tuple[float, ...]
    variance: tuple[float, ...]
    below: float
    above: float

    def outside(self, n_bytes: Column, ratio: Column) -> Column:
        """Whether a ratio leaves the limits for its length; false without a ratio."""
        def curve(terms, powers):
            return sum((t * F.pow(n_bytes + SHIFT, F.lit(float(p))) for t, p in zip(terms, powers)), F.lit(0.0))

        spread = F.sqrt(F.exp(curve(self.variance, SPREAD_POWERS)) + CURVE_ERROR ** 2)
        off = (_framed(n_bytes, ratio) - curve(self.ratio, RATIO_POWERS)) / spread
        return F.coalesce((off < -self.below) | (off > self.above), F.lit(False))


def fit_curves(length: np.ndarray, mean: np.ndarray, variance: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms of the ratio and of its variance, by maximum likelihood, from groups of ``n`` texts of about
    one length with the mean and variance of their logarithmic ratios."""
    usual = 2.0 ** np.arange(3, 21)
    length = np.append(length, usual)[:, None] + SHIFT
    x, z = length ** np.array(RATIO_POWERS, float), length ** np.array(SPREAD_POWERS, float)
    mean = np.append(mean, x[-len(usual):] @ USUAL_RATIO)
    variance = np.append(variance, np.full(len(usual), USUAL_SPREAD ** 2))
    n = np.append(n, np.full(len(usual), USUAL_TEXTS))
    spread = np.array([2 * math.log(USUAL_SPREAD), 0.0])
    for _ in range(80):
        weight = np.sqrt(n / np.exp(z @ spread))
        ratio = np.linalg.lstsq(x * weight[:, None], mean * weight, rcond=None)[0]
        square = variance + (mean - x @ ratio) ** 2
        # Fisher scoring; a step changes no logarithm of a variance by more than 1
        step = np.linalg.solve((z * n[:, None]).T @ z, z.T @ (n * (square / np.exp(z @ spread) - 1)))
        spread = spread + step / max(1.0, np.abs(z @ step).max())
    return ratio, spread


def fit_limits(good: DataFrame, below: float = 6.0, above: float = 3.5) -> Limits:
    """Limits from measured good texts: the usual ratio less ``below`` and plus ``above`` standard deviations.

    Texts are first summed up by quarter octaves of length, so a few dozen rows are fitted at any table size.
    """
    framed = _framed(F.col("bytes"), F.col("ratio"))
    seen = good.where("ratio is not null").groupBy(F.floor(F.log2("bytes") * 4)).agg(
        F.avg("bytes"), F.avg(framed), F.var_pop(framed), F.count("*")).collect()
    ratio, variance = fit_curves(*np.array([row[1:] for row in seen], float).reshape(-1, 4).T)
    return Limits(tuple(ratio.tolist()), tuple(variance.tolist()), below, above)


def judge(measured: DataFrame, limits: Limits, min_words: int = 50,
          max_repeat_percent: int = 50, chunk_share: float = 0.25) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to texts measured with ``COUNTS``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them in
    repeated windows. A text is kept if it did not fail, its ratio is inside the limits, and at most
    ``chunk_share`` of its chunks leave theirs.
    """
    odd_chunks = F.size(F.filter("chunk_ratios", lambda r: limits.outside(F.lit(CHUNK), r)))
    return measured.withColumn(
        "base_failed",
        (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
    ).withColumn(
        "kept",
        ~F.col("base_failed") & ~limits.outside(F.col("bytes"), F.col("ratio"))
        & (odd_chunks <= chunk_share * F.size("chunk_ratios")))


def _size_and_ratio(text: bytes | None) -> tuple:
    return len(text or b""), _ratio(text) if text else None


def keep_good(docs: DataFrame, labels: DataFrame, min_words: int = 50) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with limits from the documents whose ``quality`` in
    ``labels`` is 1."""
    names = [field.split()[0] for field in COUNTS.split(", ")]
    sized = docs.select("doc_id", per_text("bytes long, ratio double", _size_and_ratio)("text").alias("size"))
    good = sized.select("doc_id", "size.*").join(labels.where("quality = 1"), "doc_id", "left_semi")
    limits = fit_limits(good)  # texts stay out of the join's shuffle
    row = F.struct(*docs.columns).alias("row")
    measured = docs.select(row, per_text(COUNTS, text_counts)("text").alias("counts"))
    judged = judge(measured.select("row", *[F.col(f"counts.{n}").alias(n) for n in names]), limits, min_words)
    return judged.where("kept").select("row.*")


def compression_verdicts(docs: DataFrame, labels: DataFrame, min_words: int = 50) -> DataFrame:
    """One row per document (``doc_id``, ``text``) with the values of ``COUNTS``, ``base_failed`` and
    ``kept``; the limits come from the documents whose ``quality`` in ``labels`` is 1.

    Texts are measured once, into a checkpoint without them. Repeated documents stay repeated; an
    empty or missing text has no words and no ratio.
    """
    work_root(docs.sparkSession)
    counted = docs.select("doc_id", per_text(COUNTS, text_counts)("text").alias("counts"))
    measured = counted.select("doc_id", "counts.*").checkpoint()
    good = measured.join(labels.where("quality = 1"), "doc_id", "left_semi")
    return judge(measured, fit_limits(good), min_words)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts and the verdict for every document of a folder's table."""
    judged = compression_verdicts(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.drop("chunk_ratios")
