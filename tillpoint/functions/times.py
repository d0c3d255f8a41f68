"""Arithmetic on times without a zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def wall_micros(time: Column) -> Column:
    """Microseconds on the wall clock since 1970. Unlike a cast to a timestamp this never passes through the
    session's time zone, so days with a clock change keep 24 hours."""
    parts = (F.unix_date(F.to_date(time)) * 24, F.hour(time))
    seconds = ((parts[0] + parts[1]).cast("long") * 60 + F.minute(time)) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("long")
