from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from quarterhouse.plans.layers import Layers
from quarterhouse.plans.warehouse import Warehouse
from quarterhouse.session import build_session
from quarterhouse.sources.folder import Folder
from quarterhouse.sources.table import Table
from tests.compare import sorted_rows
from tests.made_up import make_dirty_extracts, write_extracts

# Every example runs a Spark job, so property-based tests use a few large examples.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # As on a cluster, workers must not import the package from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("odd"), *make_dirty_extracts(seed=7))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd(spark, odd_dir) -> Layers:
    return Layers(spark, odd_dir)


@pytest.fixture
def answer(spark, tmp_path):
    """Run a report on the given listings and calendar rows, in a city with wards 0 to 11."""
    lookup = [
        {"neighbourhood": f"Ward {number}", "_source_city": "alba"}
        for number in range(12)
    ]

    def run_report(report, listings=(), nights=()) -> list[tuple]:
        return sorted_rows(
            report(spark, write_extracts(tmp_path, listings, nights, lookup))
        )

    return run_report


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stop_writes(monkeypatch):
    """Fail the commit to `table` after its data files are written and expect the block to raise."""
    original_write_line = Folder.write_line

    @contextmanager
    def inject_commit_failure(table: Table):
        def write_or_fail(folder: Folder, name: str, line: str) -> None:
            if folder.path == table.path:
                raise OSError("storage went away")
            original_write_line(folder, name, line)

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "write_line", write_or_fail)
            with pytest.raises(Exception, match="storage went away") as exc_info:
                yield exc_info

    return inject_commit_failure
