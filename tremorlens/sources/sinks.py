"""Writers: stream messages, stored result tables and quarantine output.

Every writer is safe to run again: message folders are written per run,
and table appends skip rows whose id the table already holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tremorlens.functions.signal import finite_or_null
from tremorlens.functions.text import format_time

# JSON options for stream messages: nulls are written, never omitted.
JSON_OPTIONS = {"ignoreNullFields": "false"}
SHARDS = 2


def to_message(*cols: Column) -> Column:
    """A JSON object of the given (aliased) columns, nulls kept."""
    return F.to_json(F.struct(*cols), JSON_OPTIONS)


def reading_message() -> Column:
    """Input-stream message of a sample; non-finite numbers become null."""
    return to_message(F.col("Index"), F.col("device_id"),
                      *[finite_or_null(a).alias(a) for a in ("x", "y", "z", "sample_t")])


def peak_message() -> Column:
    """Peaks-stream message: upper-case keys, millisecond UTC time text."""
    return to_message(F.col("device_id").alias("DEVICE_ID"),
                      F.col("count_accel").alias("COUNT_ACCEL"),
                      F.col("peak_acceleration").alias("PEAK_ACCELERATION"),
                      format_time("acceleration_time").alias("ACCELERATION_TIME"))


def warning_message() -> Column:
    """Warnings-stream message: upper-case keys, millisecond UTC time text."""
    return to_message(F.col("device_id").alias("DEVICE_ID"),
                      F.col("warning_acceleration").alias("WARNING_ACCELERATION"),
                      format_time("warning_time").alias("WARNING_TIME"))


def shard_of(key: Column, shards: int = SHARDS) -> Column:
    """Shard of a partition key; the same key always lands on the same shard."""
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


def write_messages(messages: DataFrame, folder: str, device: str = "device_id",
                   order: str = "sample_t", shard: str = "shard") -> None:
    """Write messages under ``shard=<n>/``, in ``order`` within each device.

    Range partitioning on (device, order) keeps each device's messages in
    order across consecutive files while splitting a hot device over tasks.
    The shard leads the sort, or the writer would sort by it once more and
    lose the order below it.
    """
    (messages.repartitionByRange(device, order)
     .sortWithinPartitions(shard, device, order)
     .write.mode("errorifexists").partitionBy(shard).parquet(folder))


def split_by_outcome(decoded: DataFrame, folder: str) -> DataFrame:
    """Write decoded records under ``outcome=ok`` or ``outcome=quarantine``; returns the former.

    A record with a ``reason`` is quarantined. Records sharing ``seq_no`` are one.
    """
    rejected = F.col("reason").isNotNull()
    split = decoded.dropDuplicates(["seq_no"]).withColumn(
        "outcome", F.when(rejected, "quarantine").otherwise("ok"))
    split.write.mode("errorifexists").partitionBy("outcome").parquet(folder)
    # The schema is given, since an empty input leaves no file to read it from.
    stored = decoded.sparkSession.read.schema(split.schema).parquet(folder)
    return stored.where(F.col("outcome") == "ok")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when it has not been created yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_parts(spark: SparkSession, path: str, schema: T.StructType | str, folder: str,
               keys: list) -> DataFrame:
    """Rows of the table at ``path`` in the folders ``folder=<key>``; no other folder is even listed.

    ``folder`` is a date or a plain text or number, whose folder name is its text. No
    rows come of folders, or of a table, that don't exist yet.
    """
    names = ",".join("__HIVE_DEFAULT_PARTITION__" if k is None else str(k) for k in keys)
    try:
        if keys:
            return (spark.read.schema(schema).option("basePath", path)
                    .parquet(f"{path}/{folder}={{{names}}}"))
    except AnalysisException:
        pass
    return spark.createDataFrame([], schema)


def _touched(rows: DataFrame, path: str, id_col: str, folder: str) -> DataFrame:
    """Stored ids in the folders that ``rows`` fall into."""
    keys = [r[0] for r in rows.select(folder).distinct().collect()]
    schema = T.StructType([rows.schema[id_col], rows.schema[folder]])
    return read_parts(rows.sparkSession, path, schema, folder, keys)


def _missing(rows: DataFrame, existing: DataFrame, id_col: str) -> DataFrame:
    """Rows whose id ``existing`` lacks; the stored ids, many more than new ones, stay on the executors."""
    return rows.join(existing.select(id_col).hint("merge"), id_col, "left_anti")


def append_new(rows: DataFrame, path: str, id_col: str = "id",
               partition_by: str | list[str] | None = None, records_per_file: int = 0,
               gather: bool = False) -> None:
    """Append rows whose id the table at ``path`` lacks; create it if absent.

    The table is never dropped. Running the same append again adds nothing,
    which makes retried and redelivered batches harmless. With
    ``partition_by`` (a column that equal ids always share, such as the event
    date), the table is partitioned by it and only the partitions the new
    rows fall into are read back, so a micro-batch's cost does not grow with
    the table. Of several such columns, the first decides what is read back.
    With ``gather``, rows of a folder are brought together first, so that rows spread
    over many folders don't give a file per folder and task.
    """
    folders = [partition_by] if isinstance(partition_by, str) else partition_by or []
    existing = _touched(rows, path, id_col, folders[0]) if folders else read_if_exists(rows.sparkSession, path)
    if existing is not None:
        rows = _missing(rows, existing, id_col)
    if gather:
        rows = rows.hint("rebalance", *folders)
    writer = rows.write.mode("append").option("maxRecordsPerFile", records_per_file)
    if folders:
        writer = writer.partitionBy(*folders)
    writer.parquet(path)


# Declared schemas of the stored result tables.
TABLE_SCHEMAS = {
    "peak_accel": T.StructType([
        T.StructField("device_id", T.StringType(), False),
        T.StructField("count_acceleration", T.IntegerType()),
        T.StructField("peak_acceleration", T.DoubleType()),
        T.StructField("acceleration_time", T.TimestampType()),
        T.StructField("id", T.StringType(), False),
    ]),
    "warnings": T.StructType([
        T.StructField("device_id", T.StringType(), False),
        T.StructField("warning_acceleration", T.DoubleType()),
        T.StructField("warning_time", T.TimestampType()),
        T.StructField("id", T.StringType(), False),
    ]),
}


def scan_results(spark: SparkSession, tables: str, table: str) -> DataFrame:
    """Load a stored result table (``peak_accel`` or ``warnings``) for analysis."""
    found = read_if_exists(spark, f"{tables.rstrip('/')}/{table}")
    if found is None:
        return spark.createDataFrame([], TABLE_SCHEMAS[table])
    return found.select(*TABLE_SCHEMAS[table].fieldNames())


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict[str, str],
                id_col: str = "id", page_size: int = 1000) -> None:
    """Append rows to an existing JDBC table, skipping ids it already holds.

    The stored ids are read back through the same connection, so a retried
    batch adds nothing; rows are inserted ``page_size`` at a time and bound
    by column name.
    """
    spark = rows.sparkSession
    existing = spark.read.jdbc(url, f"(SELECT {id_col} FROM {table}) ids", properties=properties)
    rows = rows.join(existing, id_col, "left_anti")
    (rows.write.mode("append").option("batchsize", page_size)
     .jdbc(url, table, properties=properties))
