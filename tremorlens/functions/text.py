"""Time texts of the result streams: ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of every time written to or read from a result stream.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
# The same texts must match this shape exactly before they are parsed.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"


def format_time(ts: Column | str) -> Column:
    """Render a timestamp as result-stream text (session time zone UTC)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, TIME_FORMAT)


def parse_time(text: Column | str) -> Column:
    """Parse result-stream time text; null when missing or malformed."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(TIME_PATTERN),
                  F.try_to_timestamp(text, F.lit(TIME_FORMAT)))
