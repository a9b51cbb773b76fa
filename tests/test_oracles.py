"""Every batch job with a SQL statement returns exactly what the statement does."""

from __future__ import annotations

import os

import pytest

from tests.compare import duckdb_rows, spark_rows
from tremorlens.plans import batch, oracles


def _folders(data_dir: str) -> list[str]:
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", oracles.names())
def test_job_matches_statement(spark, data_dir, name):
    for folder in _folders(data_dir):
        df = getattr(batch, name)(spark, folder)
        if name in ("store_peaks", "store_warnings"):
            df = df.drop("id")
        cols, got = spark_rows(df)
        exp_cols, expected = duckdb_rows(folder, oracles.statement(name))
        assert cols == exp_cols, (folder, cols, exp_cols)
        assert got == expected, (folder, len(got), len(expected),
                                 sorted(set(got) ^ set(expected), key=repr)[:10])
