"""Archive records built from the single samples that sensors send."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlens.functions.signal import epoch_second, finite, second_timestamp
from tremorlens.operators.registry import countries

# Samples that a sensor takes in a second.
SENSOR_RATE = 32
UNKNOWN_COUNTRY = "unknown"
RECORD_COLUMNS = ["country", "device_id", "second", "x", "y", "z", "end_t", "rate"]


def build_records(samples: DataFrame, devices: DataFrame) -> DataFrame:
    """Archive records, one per device and second, from single samples as they arrived.

    Takes device_id, x, y, z, sample_t, arrival_time and seq_no. A sample's place is its
    distance from the last one, in steps of the sensor's rate; of several in one place the
    first to arrive counts, and a place without any is null. Copies are combined before
    they are sent, so a second holds a place for each step at most.
    """
    kept = samples.where(F.col("device_id").isNotNull() & finite("sample_t")).withColumn(
        "second", second_timestamp(epoch_second("sample_t"))).where("second IS NOT NULL")
    of_second = ["device_id", "second"]
    once = kept.groupBy(*of_second, "sample_t").agg(
        F.min(F.struct("arrival_time", "seq_no", "x", "y", "z")).alias("_s"))
    once = once.withColumn("end_t", F.max("sample_t").over(Window.partitionBy(*of_second)))
    steps = (F.col("end_t") - F.col("sample_t")) * SENSOR_RATE
    placed = once.groupBy(*of_second, "end_t", F.floor(steps + 0.5).cast("int").alias("_place")).agg(
        F.min("_s").alias("_s"))
    seconds = placed.groupBy(*of_second, "end_t").agg(
        F.map_from_entries(F.collect_list(F.struct("_place", "_s"))).alias("_at"), F.max("_place").alias("_far"))

    def axis(name: str) -> Column:
        places = F.sequence("_far", F.lit(0), F.lit(-1))
        return F.transform(places, lambda p: F.try_element_at("_at", p)[name]).alias(name)
    records = seconds.select(*of_second, *(axis(a) for a in "xyz"), "end_t",
                             F.lit(float(SENSOR_RATE)).alias("rate"))
    return countries(records, devices, "second").withColumn(
        "country", F.coalesce("country", F.lit(UNKNOWN_COUNTRY))).select(*RECORD_COLUMNS)
