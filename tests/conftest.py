import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import SparkSession

from stacklens.schemas import CAPTURES, SIGNATURE_RULES


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("stacklens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stacklens-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def rules(spark, sf001):
    from stacklens.sources import read_rules

    return read_rules(spark, sf001).cache()


T0 = datetime(2026, 1, 5, 12, 0, 0)


def capture_row(capture_id, body="", headers=None, domain="site.test", status=200, error=None,
                fetched_at=T0, ingested_at=None, entry_id=None):
    hdrs = None if headers is None else [{"name": n, "value": v} for n, v in headers]
    return (
        capture_id, entry_id, domain, None if domain is None else f"https://{domain}", fetched_at,
        ingested_at or fetched_at, status, error, None, 100, hdrs, body,
    )


@pytest.fixture
def make_captures(spark):
    def make(rows):
        return spark.createDataFrame(rows, CAPTURES)

    return make


@pytest.fixture
def make_rules(spark):
    def make(rows):
        return spark.createDataFrame(rows, SIGNATURE_RULES)

    return make
