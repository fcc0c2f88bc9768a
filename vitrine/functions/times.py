"""Zone-free time helpers.

Ticket times are wall-clock times with no zone (TIMESTAMP_NTZ). Streaming
watermarks need zoned instants, so the wall-clock value is read as UTC for the
event time and turned back afterwards; no session time zone ever enters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def wall_clock_as_instant(column: str) -> Column:
    """TIMESTAMP_NTZ column as a TIMESTAMP instant with the same UTC reading."""
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {column})"))


def instant_as_wall_clock(col: Column) -> Column:
    """Inverse of :func:`wall_clock_as_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), F.expr(_EPOCH))
