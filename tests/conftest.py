"""Shared fixtures: one local Spark session and the test data folder."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from strata.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", "strata-tests", {"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-tests-"))
    return session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="strata-case-")


def norm(v):
    """A comparable form of one cell: numbers as rounded floats, missing as None."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        v = v.item()
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float, int)) and not isinstance(v, bool):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    return str(v)


def as_rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(norm(v) for v in rec) for rec in pdf[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is not None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None):
    columns = columns or spark_df.columns
    got = as_rows(spark_df.toPandas(), columns)
    want = as_rows(expected, columns)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [
        [(columns[i], a, b) for i, (a, b) in enumerate(zip(g, w)) if a != b]
        for g, w in zip(got, want) if g != w
    ]
    assert not diffs, diffs[:5]
