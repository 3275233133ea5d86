import os

import pytest

from loadgate.session import configure_session, session_builder
from loadgate.sources.workspace import Workspace

pytest.register_assert_rewrite("tests.model")

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession that retries a failed task once, to mimic a cluster."""
    session = (
        session_builder()
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Tables are tiny, so the JVM's optimising compiler would cost more time than it saves.
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with daylight saving time; results must not depend on it.
        .config("spark.sql.session.timeZone", "Europe/Paris")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return configure_session(session)


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory that contains the register at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def work(spark):
    with Workspace(spark) as workspace:
        yield workspace


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the session configuration for the duration of a test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
