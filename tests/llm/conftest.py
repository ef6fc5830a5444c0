import pytest


@pytest.fixture(scope="session")
def spread(spark):
    """Return a session that mimics a cluster by using multiple partitions and shuffle joins even for tiny tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    return session
