import pytest


@pytest.fixture(scope="package")
def spark(spark):
    """Return a session with few partitions, since these operators run many small jobs."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    return session
