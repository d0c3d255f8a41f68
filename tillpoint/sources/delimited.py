"""Delimited-text export that reads back into the same values.

Spark's CSV writer runs per partition, so a report is written as a folder of
part files without passing through one process. Fields holding the delimiter,
a quote or a line break are quoted with inner quotes doubled; a null is an
empty unquoted field and an empty string is a quoted empty field, so both
survive the round trip; leading and trailing blanks are kept (the writer's
default would trim them). Numbers are written in plain decimal notation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _as_text(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as header-first UTF-8 CSV part files under ``path``."""
    _as_text(df).write.mode(mode).options(**CSV_OPTIONS).csv(path)


# The reader hands a quoted empty field over as this marker (an unquoted empty
# field stays null), and the marker is turned back into an empty string.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv_text(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read an exported folder back with every column as text."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("emptyValue", _EMPTY_MARK)
        .schema(schema)
        .csv(path)
    )
    return raw.select(
        *[F.when(F.col(f"`{c}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`")).alias(c) for c in columns]
    )
