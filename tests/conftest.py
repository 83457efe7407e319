import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from galeframe.operators.skew import BROADCAST_ROWS_SETTING, TASK_ROWS_SETTING
from galeframe.runtime.session import build_session
from tests.support.fleets import write_edge_case_fleet, write_fleet
from tests.support.frames import get_physical_plan, session_settings

# Each example runs several Spark jobs, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session with task retries, no implicit cross joins, and a time zone that results must not depend on."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_fleet(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_fleet(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_tasks(spark) -> Iterator[None]:
    """Lower the skew and broadcast thresholds so that small test datasets exceed them."""
    with session_settings(
        spark, {TASK_ROWS_SETTING: "40", BROADCAST_ROWS_SETTING: "6"}
    ):
        yield


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame checkpointed during a test."""
    plans, dataframe_class = [], type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_spy)
    return plans
