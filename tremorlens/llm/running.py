"""Running totals over a global order, without sending all rows to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlens.llm.scratch import stored

PART = "_part"


def running_totals(df: DataFrame, order: list[Column], totals: dict[str, str]) -> DataFrame:
    """Add, for each ``new: old`` in ``totals``, the sum of ``old`` over all earlier rows.

    Rows are range-partitioned by ``order`` and stored, each range is summed
    by itself, and the sums of earlier ranges (one row per range) are added.
    Rows that tie in ``order`` follow one another in any order; end it with a
    unique column where that matters. The first row gets 0.
    """
    ranged = stored(df.repartitionByRange(*order).withColumn(PART, F.spark_partition_id()),
                    "ranges")
    sums = ranged.groupBy(PART).agg(*(F.sum(old).alias(new) for new, old in totals.items()))
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: never more than the shuffle has partitions.
    offsets = F.broadcast(sums.select(
        PART, *(F.coalesce(F.sum(new).over(earlier), F.lit(0)).alias(f"_{new}") for new in totals)))
    inside = (Window.partitionBy(PART).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    summed = ranged.withColumns(
        {new: F.coalesce(F.sum(old).over(inside), F.lit(0)) for new, old in totals.items()})
    return (summed.join(offsets, PART)
            .withColumns({new: F.col(new) + F.col(f"_{new}") for new in totals})
            .drop(PART, *(f"_{new}" for new in totals)))
