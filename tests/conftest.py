import os
import uuid
from pathlib import Path

import pytest

from tallyworks.session import build_session, settings
from tests.support import LARGE_DATA_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tallyworks-tests",
        {
            "spark.master": "local[4]",
            "spark.log.level": "OFF",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            # Use a zone with DST to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def as_if_large(spark):
    """Simulate large data by disabling broadcasts and coalescing, so joins are salted and groups span partitions."""
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
