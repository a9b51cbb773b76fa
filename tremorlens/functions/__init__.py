"""Column expressions shared by the operators (all JVM built-ins)."""

from tremorlens.functions.signal import (
    acceleration,
    epoch_millis,
    epoch_second,
    finite,
    finite_or_null,
    hour_bucket,
    sample_timestamp,
    second_timestamp,
)
from tremorlens.functions.text import TIME_FORMAT, format_time, parse_time

__all__ = [
    "TIME_FORMAT",
    "acceleration",
    "epoch_millis",
    "epoch_second",
    "finite",
    "finite_or_null",
    "format_time",
    "hour_bucket",
    "parse_time",
    "sample_timestamp",
    "second_timestamp",
]
