from __future__ import annotations

import tempfile

import pytest

from shelfline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]", app_name="shelfline-tests",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    # Tests run on one machine, so a temporary folder stands in for shared storage.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfline-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
