import pytest

from bidledger.operators.joins import BROADCAST_BYTES_CONF


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def without_broadcasts(configure):
    """Disable broadcast joins to exercise the join strategy used for large tables."""
    configure({BROADCAST_BYTES_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"})
