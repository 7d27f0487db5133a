"""Shared fixtures: one Spark session and two input datasets."""

import os
from functools import cache

import pytest

from draughtline import VoyageRun, start_session
from draughtline.operators.timeline import HOT_KEY_ROWS_SETTING
from draughtline.plans import queries as job_queries
from draughtline.session import configured
from draughtline.sources.scratch import CHECKPOINT_SETTING
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        # Use a zone with daylight saving time, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # The tests run thousands of tiny stages, so small pages and a large code cache speed them up considerably.
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:MetaspaceSize=1g",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = start_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session", autouse=True)
def one_run_per_folder():
    """Cache one run per input folder so that queries do not recompute it."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(VoyageRun, "over", staticmethod(cache(VoyageRun.over)))
        monkeypatch.setattr(job_queries, "_publish", cache(job_queries._publish))
        yield


@pytest.fixture(scope="session")
def sample_folder():
    """Return the path to two years of realistic data for about 300 vessels."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    """Write small edge-case tables with many ties, boundary values, nulls and duplicates."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def as_if_huge(spark):
    """Force large-table code paths by disabling automatic broadcast joins and lowering the hot-key threshold."""
    with configured(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS_SETTING: "60"},
    ):
        yield
