"""Estimated origins of made-up earthquakes."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tremorlens.operators import epicentres

START = dt.datetime(2020, 1, 5, 4, 39, tzinfo=dt.timezone.utc)


def test_few_warnings_are_still_spread_over_tasks(spark):
    rows = [(quake, float(quake), float(i), START) for quake in range(40) for i in range(4)]
    warnings = spark.createDataFrame(rows, "quake long, latitude double, longitude double, warning_time timestamp")
    found = epicentres.estimate_origins(warnings, "quake").select(F.spark_partition_id().alias("task"))
    assert found.distinct().count() > 1
