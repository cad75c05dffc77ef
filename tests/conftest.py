"""Shared fixtures for the local SparkSession and the test input folders."""

import os

import pytest

from ledgerlake.operators import merge, ordered
from ledgerlake.runtime import build_session, settings
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def like_a_cluster(spark, monkeypatch):
    """Force large-input code paths on small data, with a session time zone far from UTC."""
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(ordered, "MAX_SLICE_ROWS", 0)
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    """Run a test on the sample data, then on the edge-case data with cluster-like settings."""
    if request.param == "awkward":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(f"{request.param}_folder")
