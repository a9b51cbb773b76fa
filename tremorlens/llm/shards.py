"""Key ranges of about equal size, the same on every run."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlens.llm.running import running_totals
from tremorlens.llm.scratch import stored


MOST_RANGES = 20_000


def key_ranges(sizes: DataFrame, shard_bytes: int) -> list[tuple[int | None, int | None]]:
    """First and last key of each range, in order.

    ``sizes`` has ``key`` (long) and ``size``. A range starts where the running
    total passes another ``shard_bytes``; rows with equal keys share a range.
    The list has one entry per range, that is total size over ``shard_bytes``, but at
    most about ``MOST_RANGES``: of a larger table the ranges are larger.
    """
    per_key = stored(sizes.groupBy("key").agg(F.sum("size").alias("size")), "sizes")
    total = per_key.agg(F.sum("size")).first()[0] or 0
    shard_bytes = max(shard_bytes, total // MOST_RANGES)
    before = running_totals(per_key, [F.col("key").asc_nulls_first()], {"before": "size"})
    found = before.groupBy(F.expr(f"before div {shard_bytes}").alias("n")).agg(
        F.min(F.struct("key")).alias("lo"), F.max(F.struct("key")).alias("hi"))
    return [(r.lo.key, r.hi.key) for r in found.orderBy("n").collect()]


def range_number(key: Column, ranges: list[tuple]) -> Column:
    """The number of the range that holds a key; null keys are in the first."""
    starts = np.array([lo for lo, _ in ranges[1:]], np.int64)

    def of(keys: pa.Array) -> pa.Array:
        least = np.iinfo(np.int64).min
        found = np.searchsorted(starts, keys.fill_null(least).to_numpy(zero_copy_only=False), "right")
        return pa.array(found.astype(np.int32))
    return F.arrow_udf(of, "int")(key)
