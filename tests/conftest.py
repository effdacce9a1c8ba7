import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ruckmart.config import Settings
from ruckmart.plans.models import Models
from ruckmart.runtime import build_session
from ruckmart.sources.warehouse import Warehouse
from tests.building import (
    Rows,
    write_source_files,
    create_dataframes,
    make_input_tables,
)
from tests.scrambled import generate_random_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler: its overhead outweighs the gain on thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Some tests sum shuffle records across stages, and Spark retains only 1,000 stages by default.
        "spark.ui.retainedStages": "20000",
        # Use a large UTC offset with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to the realistic sample input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def scrambled() -> dict[str, Rows]:
    return generate_random_tables(seed=1)


@pytest.fixture(scope="session")
def scrambled_folder(scrambled, tmp_path_factory) -> str:
    return write_source_files(tmp_path_factory.mktemp("scrambled"), scrambled)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def models(spark) -> Callable[..., Models]:
    """Return a factory that builds the models for a small league from the given rows."""
    return lambda settings=Settings(), **tables: Models(
        create_dataframes(spark, make_input_tables(**tables)), settings
    )


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def stop_at_commit(monkeypatch) -> Callable[[str], None]:
    """Inject a one-time failure after a table's files are written but before they are committed."""

    def inject_failure(table_name: str) -> None:
        original_commit = Warehouse._commit

        def failing_commit(self, name, version):
            if name != table_name:
                return original_commit(self, name, version)
            monkeypatch.setattr(Warehouse, "_commit", original_commit)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Warehouse, "_commit", failing_commit)

    return inject_failure
