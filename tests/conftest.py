import os

import pytest

from chatmart.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # Month partitions this small are faster to list on the driver than in a separate Spark job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # The tables are tiny, so the optimizing JIT compiler would cost more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            # One test deliberately fails the same stages repeatedly.
            "spark.stage.maxConsecutiveAttempts": "100",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor, such as `sf0.01`, to its sample data directory."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample datasets",
            pytrace=False,
        )
    return lambda scale_factor: os.path.join(root, scale_factor)


@pytest.fixture
def split_session(spark):
    """Return a session with shuffle partition coalescing and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
