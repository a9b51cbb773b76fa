"""Declared schemas of the relations the jobs read and write."""

from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("seq_no", T.LongType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("Index", T.IntegerType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
    T.StructField("sample_t", T.DoubleType()),
])

WIRE_MESSAGES = T.StructType([
    T.StructField("seq_no", T.LongType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("data", T.BinaryType()),
])

RESULT_MESSAGES = T.StructType([
    T.StructField("seq_no", T.LongType()),
    T.StructField("stream_name", T.StringType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("data", T.StringType()),
])

ARCHIVE_RECORDS = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("x", T.ArrayType(T.DoubleType())),
    T.StructField("y", T.ArrayType(T.DoubleType())),
    T.StructField("z", T.ArrayType(T.DoubleType())),
    T.StructField("end_t", T.DoubleType()),
    T.StructField("rate", T.DoubleType()),
])

# Fields of one input-stream message. Index and device_id are read as
# variants so that their JSON type (string, integer, other) stays visible.
WIRE_PAYLOAD = ("Index VARIANT, device_id VARIANT, x DOUBLE, y DOUBLE, "
                "z DOUBLE, sample_t DOUBLE")

# Fields of one result-stream message; keys are upper case.
RESULT_PAYLOAD = ("DEVICE_ID VARIANT, COUNT_ACCEL VARIANT, PEAK_ACCELERATION DOUBLE, "
                  "ACCELERATION_TIME STRING, WARNING_ACCELERATION DOUBLE, WARNING_TIME STRING")

DEVICES = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("effective_from", T.TimestampType()),
    T.StructField("effective_to", T.TimestampType()),
])
