"""Shared fixtures: a local Spark session and the source datasets that jobs are tested on."""

import pytest

from haulview.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import get_dataset_path, write_source_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            # Results must not depend on the time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={tmp_dir}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def given_folder():
    return get_dataset_path("sf0.01")


@pytest.fixture(params=["given", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")
