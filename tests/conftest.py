from __future__ import annotations

import os
from pathlib import Path

import pytest

from birthroll.session import build_session, session_setting
from tests.awkward import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.retainedExecutions": "1",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), n_files=3, **make_edge_case_tables()
    )


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that small tables exercise large-table code paths."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def many_tasks(spark):
    """Add shuffle partitions and disable AQE coalescing so that small shuffles use many tasks."""
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", "16"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        yield
