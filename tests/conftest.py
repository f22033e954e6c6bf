import pytest

from loadbay.session import get_session, create_scratch_database
from tests.odd_rows import EDGE_CASE_DATASETS
from tests.support import write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    spark_config = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    with pytest.MonkeyPatch.context() as monkeypatch:
        # The tests run many short jobs, which are fastest with only the JVM's C1 compiler enabled.
        monkeypatch.setenv(
            "SPARK_SUBMIT_OPTS",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        session = get_session("local[*]", {"spark.driver.memory": "4g", **spark_config})
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("odd"), **EDGE_CASE_DATASETS)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_datasets(
        tmp_path_factory.mktemp("empty"),
        load_manifest=EDGE_CASE_DATASETS["load_manifest"],
    )


@pytest.fixture
def database(spark):
    return create_scratch_database(spark, "test")
