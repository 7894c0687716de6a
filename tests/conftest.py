import os
from collections import defaultdict
from contextvars import ContextVar
from pathlib import Path
from threading import Lock

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrameWriter

from tallyhouse.operators.skew import HOT_GROUP_SETTING
from tallyhouse.session import start_session
from tallyhouse.sources.files import Record
from tallyhouse.sources.warehouse import Warehouse
from tests.builders import Stopped, get_query_plan, write_tables
from tests.odd_tables import make_edge_case_tables

# Each example runs a Spark query, so use a small, deterministic set of examples.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


def pytest_collection_modifyitems(items):
    """Start the job comparisons first and await them last, so they overlap with other tests."""
    comparison_tests = [item for item in items if "comparisons" in item.fixturenames]
    other_tests = [item for item in items if item not in comparison_tests]
    items[:] = comparison_tests[:1] + other_tests + comparison_tests[1:]


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # The suite runs thousands of tiny queries, so favor startup time over throughput.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.shuffle.sort.bypassMergeThreshold": "1",
            "spark.buffer.pageSize": "1m",
            "spark.default.parallelism": "3",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session that forces large-scale plans on small data, in a half-hour time zone."""
    session = spark.newSession()
    for name, value in {
        HOT_GROUP_SETTING: "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        "spark.sql.session.timeZone": "America/St_Johns",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def largest_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def written_plans(monkeypatch):
    """Capture this test's write plans, keyed by table name or "scratch"; ignore background jobs."""
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet
    in_test_context = ContextVar("is_ours")
    explain_lock = Lock()

    def capture_plan_and_write(writer, path, *args, **kwargs):
        if in_test_context.get(False):
            parent_dir = Path(path).parent
            name = parent_dir.parent.name if parent_dir.name == "data" else "scratch"
            with explain_lock:
                plans[name].append(get_query_plan(writer._df))
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    in_test_context.set(True)
    return plans


@pytest.fixture
def stop_before(monkeypatch, tmp_path):
    """Inject a single failure just before the `nth` commit of the table or record `name`."""

    def inject_failure(name, nth=1):
        original_write, write_attempts = Record.write, []

        def write_or_fail(record, *args, **kwargs):
            if (
                record.path.startswith(str(tmp_path))
                and f"/{name}/" in f"{record.path}/"
            ):
                write_attempts.append(record.path)
                if len(write_attempts) == nth:
                    raise Stopped(name)
            original_write(record, *args, **kwargs)

        monkeypatch.setattr(Record, "write", write_or_fail)

    return inject_failure
