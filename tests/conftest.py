import os
from pathlib import Path

import pytest

from sliceload import Workspace, build_session
from sliceload.operators.skew import MIN_BUCKET_ROWS_SETTING
from tests.awkward_tables import write_tables
from tests.support import configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    return session


@pytest.fixture
def workspace(spark):
    return Workspace.fresh(spark, "test")


@pytest.fixture
def tiny_lanes(spark):
    """Treat keys with over 20 rows as hot and disable auto-broadcast to exercise skew handling."""
    settings = {
        MIN_BUCKET_ROWS_SETTING: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings):
        yield


@pytest.fixture(scope="session")
def samples():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), seed=None)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Parametrize over the smallest sample tables and the edge-case tables with hot keys split."""
    if request.param == "sample":
        return str(request.getfixturevalue("samples") / "sf0.001")
    request.getfixturevalue("tiny_lanes")
    return request.getfixturevalue("awkward_dir")
