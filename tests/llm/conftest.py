import pytest


@pytest.fixture(scope="package")
def spark(spark):
    """Return a session with fewer shuffle partitions, since the LLM operators run many small jobs."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session
