import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    checkpoints = tempfile.mkdtemp(prefix="weir-test-ckpt-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("weir-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture()
def tmp_root(tmp_path) -> str:
    return str(tmp_path)
