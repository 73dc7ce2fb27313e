import os
from contextlib import contextmanager

import pytest

from tests import made_up
from tests.compare import planning_for_large_data
from txnrisk.session import build_session
from txnrisk.storage import batches


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # DST and a half-hour offset expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def like_a_cluster(spark):
    with planning_for_large_data(spark):
        yield


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that injects a commit failure and asserts that the block raises it.

    The failure occurs just before committing a directory whose path contains `part`, or just after
    that commit if `committed` is true.
    """
    original_touch = batches.touch

    @contextmanager
    def inject_commit_failure(part: str, committed: bool = False):
        def touch_or_fail(spark, marker_path):
            if committed or f"/{part}" not in marker_path:
                original_touch(spark, marker_path)
            if f"/{part}" in marker_path:
                raise RuntimeError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(batches, "touch", touch_or_fail)
            yield

    return inject_commit_failure
