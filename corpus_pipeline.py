"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, reads what else it needs from the folder of
source tables, and its result is written before the next one starts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm import (
    compression_quality,
    genetic_packing,
    language_bayes,
    minmax_dedup,
    suffix_decontamination,
)
from tillpoint.session import work_root


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents whose language is recognised; a missing language is filled in."""
    model = language_bayes.train(docs)
    found = docs.withColumn("_found", model.column("text")).where(
        (F.col("_found.lang") != language_bayes.UNKNOWN) & (F.col("_found.score") >= 0.5))
    return found.withColumn("lang", F.coalesce("lang", "_found.lang")).select(docs.columns)


def check_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that are neither repetitive nor incompressible; short ones are judged by their length."""
    return compression_quality.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"), min_words=1)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: five-word shingles, 80 % in common."""
    return minmax_dedup.keep_one_per_group(docs, size=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that do not repeat the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return suffix_decontamination.drop_contaminated(docs, benchmark)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into sequences of 4096 tokens."""
    return genetic_packing.pack(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("language", identify_language),
    ("quality", check_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the packed pieces.

    Stage results stay in the session's shared folder, each run under a name of its own.
    """
    root = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
