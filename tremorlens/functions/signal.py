"""Acceleration and sensor-time expressions.

Sensor time arrives as epoch seconds in a double. A sample belongs to the
second of ``trunc(sample_t * 1000)`` milliseconds, so a sample 0.9996 s past
a second stays in that second.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A timestamp holds microseconds in 64 bits, so no time beyond this many epoch
# seconds can be one; such values are treated like any other non-finite time.
_MAX_EPOCH_SECONDS = 9.2e12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: Column | str) -> Column:
    """True when the double is neither null, NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_null(c: Column | str) -> Column:
    """The value when finite, else null."""
    return F.when(finite(c), _col(c))


def acceleration(y: Column | str = "y", z: Column | str = "z") -> Column:
    """Horizontal magnitude ``sqrt(y*y + z*z)``; x (gravity) is ignored.

    Null when either axis is null, NaN or infinite. ``hypot`` is avoided on
    purpose: it rounds differently from the plain formula.
    """
    y, z = finite_or_null(y), finite_or_null(z)
    return F.sqrt(y * y + z * z)


def epoch_millis(t: Column | str = "sample_t") -> Column:
    """Epoch seconds times 1000, truncated toward zero; null if not finite."""
    t = _col(t)
    ok = finite(t) & (F.abs(t) < F.lit(_MAX_EPOCH_SECONDS))
    return F.when(ok, (t * F.lit(1000.0)).cast("long"))


def sample_timestamp(t: Column | str = "sample_t") -> Column:
    """Sensor time as a millisecond UTC timestamp (``sample_tt``)."""
    return F.timestamp_millis(epoch_millis(t))


def epoch_second(t: Column | str = "sample_t") -> Column:
    """Epoch second a sample belongs to, as a long (floor of the millis)."""
    return F.floor(epoch_millis(t) / F.lit(1000))


def second_timestamp(sec: Column | str) -> Column:
    """An epoch-second long as a timestamp."""
    return F.timestamp_seconds(_col(sec))


def hour_bucket(sec: Column | str, bucket_seconds: int = 3600) -> Column:
    """Time bucket of an epoch second; bounds the rows of one device per task."""
    return F.floor(_col(sec) / F.lit(bucket_seconds))
