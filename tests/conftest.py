import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tableferry import Database, FolderDestination

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with task retries and a DST-observing time zone to expose time zone bugs."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={base_dir}")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folders(spark, tmp_path):
    return FolderDestination(spark, str(tmp_path / "targets"), batch_rows=10)


@pytest.fixture
def database(spark):
    with Database.embedded(spark, batch_rows=10) as db:
        yield db


@pytest.fixture(params=["folders", "database"])
def destination(request):
    """Parametrize a test over each destination type, with a batch size of ten rows."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run a test with and without automatic broadcast joins."""
    if request.param == "shuffle":
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
