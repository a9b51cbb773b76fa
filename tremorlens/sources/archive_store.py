"""The sensor archive as a stored table, laid out by country and day.

Every record is stored once under an id made from all its values, so converting the
same archive again adds nothing. A folder ``area=<country>/day=<date>`` holds one
country's day. Countries are kept exactly, and a folder name can't hold every text
(an empty one becomes null, and some file systems ignore case), so ``area`` is the
country's UTF-8 in hexadecimal and the column ``country`` is stored beside it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlens.functions.signal import epoch_second, finite, second_timestamp
from tremorlens.sources import sinks
from tremorlens.sources.archive import ARCHIVE_COLUMNS, rejection

STORED = ("id string, country string, device_id string, x array<double>, y array<double>, "
          "z array<double>, end_t double, rate double, area string, day date")
# Files of one folder hold so many records at most.
RECORDS_PER_FILE = 1_000_000


def area_of(country: Column) -> Column:
    """The folder name of a country."""
    return F.concat(F.lit("x"), F.hex(F.encode(country, "UTF-8")))


def _identity() -> Column:
    """A digest of all values of a record; nulls equal nulls, NaN equals NaN and 0 equals -0."""
    def plain(values: Column) -> Column:
        return F.transform(values, lambda v: v + F.lit(0.0))
    columns = [plain(F.col(c)).alias(c) if c in "xyz" else F.col(c) for c in ARCHIVE_COLUMNS]
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def distinct_records(archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records that can be stored, with ``id``, ``area`` and ``day``, and the others with a ``reason``.

    Records equal in every column are one. Copies are combined before they are sent.
    """
    reason = F.coalesce(rejection(), F.when(~finite("end_t"), F.lit("end_t")))
    rows = archive.select(*ARCHIVE_COLUMNS, _identity().alias("id"), area_of(F.col("country")).alias("area"),
                          F.to_date(second_timestamp(epoch_second("end_t"))).alias("day"), reason.alias("reason"))

    def once(kept: DataFrame, *more: str) -> DataFrame:
        columns = [*ARCHIVE_COLUMNS, *more]
        return kept.groupBy("id").agg(*(F.first(c).alias(c) for c in columns))
    return once(rows.where("reason IS NULL"), "area", "day"), once(rows.where("reason IS NOT NULL"), "reason")


def store_archive(archive: DataFrame, table: str, quarantine: str) -> None:
    """Add the records that ``table`` lacks; rejected ones go to ``quarantine`` with a reason."""
    good, bad = distinct_records(archive)
    sinks.append_new(good, table, partition_by=["day", "area"], records_per_file=RECORDS_PER_FILE)
    sinks.append_new(bad, quarantine)


def read_archive(spark: SparkSession, table: str, country: str | None = None,
                 first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Stored records with their ``day``; only the folders of the country and days asked for are read."""
    rows = spark.read.schema(STORED).parquet(table)
    if country is not None:
        rows = rows.where(F.col("area") == F.lit("x" + country.encode().hex().upper()))
    if first_day is not None:
        rows = rows.where(F.col("day") >= F.lit(first_day))
    if last_day is not None:
        rows = rows.where(F.col("day") <= F.lit(last_day))
    return rows.select(*ARCHIVE_COLUMNS, "day")


def inventory(records: DataFrame) -> DataFrame:
    """Per country and day: devices, records, samples (null ones too) and the span of end times."""
    return records.groupBy("country", "day").agg(
        F.count_distinct("device_id").alias("devices"), F.count("*").alias("records"),
        F.sum(F.size("x")).alias("samples"), F.min("end_t").alias("first_end_t"),
        F.max("end_t").alias("last_end_t"))
