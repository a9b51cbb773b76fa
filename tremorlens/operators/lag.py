"""Arrival delay of the input stream, per device.

How long after its sensor time a record reaches the service decides how long
the per-second peak stage should wait. Quantiles come from a mergeable
sketch (``percentile_approx``), which aggregates partially before the
exchange: a device with a third of all records never gathers its values in
one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlens.functions.signal import finite

LAG_COLUMNS = ["device_id", "records", "lag_p50", "lag_p95", "lag_max", "over_wait"]
# Relative rank error of the quantile sketch is about 1 / ACCURACY.
ACCURACY = 10_000


def ingest_lag(readings: DataFrame, wait_seconds: float = 1.0) -> DataFrame:
    """Per device: records, median, 95th percentile and largest arrival lag
    in seconds, and how many records arrived more than ``wait_seconds`` late."""
    kept = (readings.where(F.col("device_id").isNotNull() & finite("sample_t"))
            .select("seq_no", "device_id", "ingest_time", "sample_t")
            .dropDuplicates(["seq_no"]))
    lag = F.unix_micros("ingest_time") / F.lit(1_000_000.0) - F.col("sample_t")
    per = kept.select("device_id", lag.alias("lag"))
    return per.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("lag", 0.5, ACCURACY).alias("lag_p50"),
        F.percentile_approx("lag", 0.95, ACCURACY).alias("lag_p95"),
        F.max("lag").alias("lag_max"),
        F.count(F.when(F.col("lag") > F.lit(wait_seconds), True)).alias("over_wait"),
    ).select(*LAG_COLUMNS)
