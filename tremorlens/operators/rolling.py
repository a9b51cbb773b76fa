"""Row-frame rolling minimum that survives a hot device.

``min(v) OVER (PARTITION BY device ORDER BY t ROWS p PRECEDING)`` would put
all of one device's rows into a single task; one device may carry a third of
the data. Rows are instead partitioned by (device, time bucket), whose size
is bounded by the bucket width. Inside a bucket the frame comes from ``lag``.
The first ``p`` rows of a bucket also need the last ``p`` rows before it; a
small table of each bucket's last ``p`` rows, carried forward over the
device's buckets, supplies them. The frame counts rows, so it reaches across
gaps of any length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rolling_min(df: DataFrame, key: str, bucket: str, order: Sequence[str], value: str,
                preceding: int = 3, out: str = "rolling_min") -> DataFrame:
    """Add ``out`` = min of non-null ``value`` over this row and ``preceding`` before it.

    ``bucket`` must not decrease along ``order`` within a ``key``; rows are
    ordered by ``order`` within the key. Nulls are skipped; all-null gives null.
    """
    d, earlier, helpers = _with_earlier(df, key, bucket, order, value, preceding)
    return d.withColumn(out, F.least(F.col(value), *earlier)).drop(*helpers)


def rolling_minima(df: DataFrame, key: str, bucket: str, order: Sequence[str], value: str,
                   preceding: int) -> DataFrame:
    """Add ``minima``, whose item ``p`` is :func:`rolling_min` over ``p`` rows before, up to ``preceding``.

    Each item is the lesser of the one before it and one more value.
    """
    d, earlier, helpers = _with_earlier(df, key, bucket, order, value, preceding)
    minima = F.aggregate(
        F.array(*earlier), F.array(F.col(value)),
        lambda found, v: F.concat(found, F.array(F.least(F.element_at(found, -1), v))))
    return d.withColumn("minima", minima).drop(*helpers)


def _with_earlier(df: DataFrame, key: str, bucket: str, order: Sequence[str], value: str,
                  preceding: int) -> tuple[DataFrame, list[Column], list[str]]:
    """``df`` with helper columns, ``value`` of the 1st to the last row before, and the helpers' names."""
    part = [key, bucket]
    w = Window.partitionBy(*part).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = df.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(whole))
    for j in range(1, preceding + 1):
        d = d.withColumn(f"_lag{j}", F.lag(value, j).over(w))

    # Last `preceding` rows of every (key, bucket), at most `preceding` each.
    tail = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    tails = (d.where(F.col("_rn") > F.col("_n") - preceding)
             .groupBy(*part).agg(F.collect_list(tail).alias("_tail")))
    # Every non-empty bucket holds a row, so `preceding` earlier buckets hold
    # at least `preceding` rows: enough to fill any frame.
    wb = Window.partitionBy(key).orderBy(bucket).rowsBetween(-preceding, -1)
    carry = tails.select(
        *part,
        F.transform(F.array_sort(F.flatten(F.collect_list("_tail").over(wb))),
                    lambda s: s["_v"]).alias("_carry"))

    d = d.join(carry, part, "left")
    rn = F.col("_rn")
    prev = [F.when(rn > j, F.col(f"_lag{j}"))
            .otherwise(F.try_element_at(F.col("_carry"), rn - F.lit(j + 1)))
            for j in range(1, preceding + 1)]
    return d, prev, ["_rn", "_n", "_carry", *(f"_lag{j}" for j in range(1, preceding + 1))]
