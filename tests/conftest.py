import os

import pytest
from pyspark.sql import DataFrameWriter

from patronage.session import build_session
from tests.shops import make_edge_case_tables, write_shop
from tests.stops import with_failure_injection


@pytest.fixture(scope="session", autouse=True)
def stoppable_writes():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter, "parquet", with_failure_injection(DataFrameWriter.parquet)
        )
        yield


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        # Use a zone far from UTC with daylight saving time, since results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return plans


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_shop():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def split_shop(tmp_path_factory):
    """The edge-case dataset of ``odd_shop``, split into three files per table."""
    return write_shop(
        tmp_path_factory.mktemp("split"), files=3, **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def idle_shop(tmp_path_factory):
    """A dataset in which every table except customers is empty."""
    return write_shop(
        tmp_path_factory.mktemp("idle"),
        shop_customers=make_edge_case_tables()["shop_customers"],
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty"))
