"""Shared fixtures. ``TEST_DATA_DIR`` points to the folder containing the sample tables for each scale factor."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from factorloom.runtime import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from factorloom.session import build_session
from factorloom.sources.tables import SCHEMAS
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import add_file, configured

settings.register_profile(
    "spark",
    deadline=None,
    max_examples=8,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    resource_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    # ``count_records_read`` looks up every stage of an action, so Spark must retain them all during a long run.
    session = build_session(
        "local[*,2]", {**resource_conf, "spark.ui.retainedStages": "100000"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def scale_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def tiny_dir():
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return scale_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        add_file(folder, name, [])
    return str(folder)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Run a test once on the sample tables and once on the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def large_table_plans(spark):
    """Lower the size limits so that small test tables use the query plans meant for very large tables."""
    limits = {MAX_GROUP_ROWS: "5", MAX_BROADCAST_BYTES: "0"}
    with configured(
        spark, {**limits, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(params=["small_table_plans", "large_table_plans"])
def either_plan(request):
    """Run a test once with the default size limits and once with the lowered limits."""
    if request.param == "large_table_plans":
        request.getfixturevalue(request.param)
