"""Word rules and the Arrow bridge shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Lower-cases A-Z and blanks every ASCII character that is neither a letter nor a digit.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def spaced_words(text: bytes) -> list[bytes]:
    """Runs of characters between ASCII white space, A-Z lower-cased."""
    return text.lower().split()


def plain_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(_PLAIN).split()


#: Texts that are Python objects at one time; a worker's memory does not depend on Spark's batch size.
SLICE = 500


def bound_batches(spark: SparkSession) -> None:
    """From now on the session sends at most ``SLICE`` rows at a time to Python workers.

    Spark's own limit of 10,000 rows holds every text of a batch several times, in the executor and in the
    worker. A smaller limit stays as it is.
    """
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(limit)) <= SLICE:
        spark.conf.set(limit, SLICE)


def per_batch(schema: str, measure: Callable[[list[bytes | None]], Sequence[Sequence]]):
    """A column function that hands up to ``SLICE`` texts at a time to ``measure`` as UTF-8 bytes and
    returns its columns as one struct of the given schema.

    Spark keeps the other columns of the row outside Python.
    """
    kind = StructType.fromDDL(schema)
    bound_batches(SparkSession.active())

    @arrow_udf(kind)
    def measured(text: pa.Array) -> pa.Array:
        fields, parts = [pa.field(f.name, to_arrow_type(f.dataType)) for f in kind], []
        for at in range(0, max(len(text), 1), SLICE):
            columns = measure(text.slice(at, SLICE).cast(pa.binary()).to_pylist())
            parts.append(pa.StructArray.from_arrays(
                [pa.array(values, f.type) for values, f in zip(columns, fields, strict=True)], fields=fields))
        return pa.concat_arrays(parts)

    return measured


def per_text(schema: str, measure: Callable[[bytes | None], tuple]):
    """As ``per_batch`` for a function of one text that returns one value per column."""
    width = len(StructType.fromDDL(schema))

    def rows(texts):
        found = [measure(text) for text in texts]
        return list(zip(*found)) if found else [[] for _ in range(width)]

    return per_batch(schema, rows)
