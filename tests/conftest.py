import pytest

from shelflink.session import session_builder
from tests.support import made_up
from tests.support.dataset import Dataset, sample_folder


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="data to compare the jobs on: 'empty', 'made-up-<seed>' or folders in TEST_DATA_DIR, with commas",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        default_datasets = (
            "made-up-1,sf0.01"
            if metafunc.definition.get_closest_marker("sample_tables")
            else "made-up-1"
        )
        metafunc.parametrize(
            "data",
            (metafunc.config.getoption("tables") or default_datasets).split(","),
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("shelflink-tests")
        # Retry failed tasks, as a cluster would.
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data(request, spark, tmp_path_factory):
    dataset_name = request.param
    if dataset_name == "empty":
        return Dataset(made_up.write_tables(tmp_path_factory.mktemp(dataset_name)))
    if dataset_name.startswith("made-up-"):
        tables = made_up.generate_tables(
            seed=int(dataset_name.removeprefix("made-up-"))
        )
        return Dataset(
            made_up.write_tables(tmp_path_factory.mktemp(dataset_name), **tables)
        )
    return Dataset(sample_folder(dataset_name))


@pytest.fixture
def like_a_cluster(spark):
    """Return a session that simulates large tables by disabling automatic broadcast joins and using tiny partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session
