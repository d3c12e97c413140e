from __future__ import annotations

import os
from pathlib import Path

import pytest

from placematch.operators import skew
from placematch.session import build_session
from placematch.storage import WorkArea


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample dataset with a few thousand places per source."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def area(spark, tmp_path) -> WorkArea:
    return WorkArea(spark, str(tmp_path / "area"))


@pytest.fixture
def tiny_slices(monkeypatch) -> None:
    """Lower the hot-key and broadcast thresholds so that small inputs trigger skew handling."""
    monkeypatch.setattr(skew, "PAIRING_SLICE_ROWS", 12)
    monkeypatch.setattr(skew, "LOOKUP_SLICE_ROWS", 12)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 12)


@pytest.fixture(params=["even", "skewed"])
def either_path(request) -> None:
    """Run a test on both the default and the skew-handling code paths."""
    if request.param == "skewed":
        request.getfixturevalue("tiny_slices")
