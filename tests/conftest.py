import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from tidewatch.session import build_session

    session = build_session("local[4]", shuffle_partitions=8, driver_memory="6g", app_name="tidewatch-tests")
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewatch-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, "sf0.001")


def landed_rows(spark, rows, topic="t", start=None):
    """Landed messages built in the test: (value or None, key) pairs in arrival order, one per second."""
    import datetime as dt

    from tidewatch.schemas import MESSAGE
    start = start or dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    out = []
    for i, (value, key) in enumerate(rows):
        v = value.encode() if isinstance(value, str) else value
        k = key.encode() if isinstance(key, str) else key
        out.append((k, v, topic, 0, i, start + dt.timedelta(seconds=i), 1, None))
    return spark.createDataFrame(out, MESSAGE)
