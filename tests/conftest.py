import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    # A session zone other than UTC shows that results do not depend on it.
    session = (SparkSession.builder.master("local[4]").appName("sensorlake-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "America/New_York")
               .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="sensorlake-wh-"))
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="sensorlake-ckpt-"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def rows_of(df, cols=None):
    """Rows of a Spark DataFrame as sorted tuples, floats rounded for comparison."""
    cols = cols or df.columns
    out = [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    return sorted(out, key=repr)


def _norm(v):
    import math
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v
