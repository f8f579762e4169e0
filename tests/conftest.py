import os
from collections.abc import Callable, Iterator

import hypothesis
import pytest
from pyspark.sql import SparkSession

from tests import odd_shop
from tests.builders import to_datetime, line
from tillhouse.session import create_session

# Each example is a Spark job, so property tests use a few large, deterministic examples.
hypothesis.settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Let the many test sessions share generated code.
            "spark.sql.artifact.isolation.enabled": "false",
            # Use a zone with daylight saving time to verify that results are time zone independent.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    yield session
    session.stop()


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The small dataset plus the edge-case rows from ``odd_shop``."""
    return odd_shop.write_tables(
        tmp_path_factory.mktemp("odd"), odd_shop.ROWS_BY_TABLE, base=small_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A dataset with no sales and one header-only CSV export."""
    rows_by_table = {"invoice_csv": [("empty.csv", 1, odd_shop.HEADER)]}
    return odd_shop.write_tables(tmp_path_factory.mktemp("empty"), rows_by_table)


@pytest.fixture(scope="session")
def one_sale_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A dataset with one sale each in the invoice history, CSV export and feed."""
    csv_lines = [odd_shop.HEADER, "1,MUG,A MUG,1,2024-01-02 09:00:00,1.0,1,UK"]
    rows_by_table = {
        "invoice_lines": [line()],
        "invoice_csv": [
            ("one.csv", line_no, text)
            for line_no, text in enumerate(csv_lines, start=1)
        ],
        "invoice_feed": [
            (1, to_datetime("2024-01-03"), *line("2", time="2024-01-03", customer=2))
        ],
    }
    return odd_shop.write_tables(tmp_path_factory.mktemp("one_sale"), rows_by_table)
