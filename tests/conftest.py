"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import math
import os

import pytest

from paysift.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session(master="local[*]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": str(checkpoints)})
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def as_multiset(rows) -> list:
    """Rows as a sorted list of normalised tuples (floats to 6 places)."""
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=_key)
