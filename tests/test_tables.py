"""Tests for table storage and scratch directories."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from tallyhouse.session import run_concurrently
from tallyhouse.sources import tables
from tallyhouse.sources.files import ConcurrentWriteError, Record
from tallyhouse.sources.inputs import create_literal_df
from tallyhouse.sources.scratch import (
    materialize,
    materialize_all,
    materialize_with_cleanup,
    passing_scratch,
    get_scratch_root,
)
from tallyhouse.sources.tables import MissingTableError
from tallyhouse.sources.warehouse import DraftWarehouse
from tests.builders import (
    Stopped,
    get_data_files,
    collect_rows,
    collect_new_file_values,
)

SCHEMA = "id int, day date"
JANUARY, FEBRUARY, MARCH = (date(2011, month, 5) for month in (1, 2, 3))
INITIAL_ROWS = [(1, JANUARY), (2, FEBRUARY), (3, None)]


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, SCHEMA)


@pytest.fixture
def table(warehouse, rows):
    days_table = warehouse.table("days", month_of="day")
    days_table.overwrite(rows(*INITIAL_ROWS))
    return days_table


def test_read_prunes_month_partitions(table):
    january_df = table.read(table.months_between(date(2010, 6, 1), date(2011, 1, 1)))
    assert collect_rows(january_df) == [(1, JANUARY)]
    assert all("201101" in path for path in january_df.inputFiles())


def test_replace_months_does_not_rewrite_other_partitions(table, rows):
    version = table.version()
    folders_before = table.folders()
    table.replace_months([201102], rows((4, MARCH)))
    assert collect_rows(table.read()) == [(1, JANUARY), (3, None), (4, MARCH)]
    assert table.folders()[201101] == folders_before[201101]
    assert table.months_changed_since(version) == [201102, 201103]
    assert table.unused_folders() == [f"{table.path}/{folders_before[201102][0]}"]


def test_replace_days_writes_only_replacement_rows(table, rows):
    next_day = date(2011, 1, 6)
    table.append(rows((4, JANUARY), (5, next_day)))
    version = table.version()
    files_before = get_data_files(table)
    table.replace(rows((6, JANUARY)), days=[JANUARY, FEBRUARY])
    assert collect_rows(table.read()) == [(3, None), (5, next_day), (6, JANUARY)]
    assert collect_rows(table.read_days([JANUARY])) == [(6, JANUARY)]
    assert collect_new_file_values(files_before, table, "id") == [6]
    assert table.months_changed_since(version) == [201101, 201102]


def test_replace_months_on_unpartitioned_table_replaces_by_day(warehouse, rows):
    table = warehouse.table("small", dated_by="day")
    table.overwrite(rows(*INITIAL_ROWS))
    files_before = get_data_files(table)
    table.replace_months([201102], rows((4, FEBRUARY)))
    assert collect_rows(table.read()) == [(1, JANUARY), (3, None), (4, FEBRUARY)]
    assert collect_new_file_values(files_before, table, "id") == [4]


def test_read_returns_latest_row_per_key_before_and_after_compaction(
    warehouse, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_MONTH", 3)
    table = warehouse.table("keyed", key=["id"])
    expected = {}
    for batch in (
        INITIAL_ROWS,
        [(1, MARCH), (5, None)],
        [(1, None)],
        [(5, MARCH)],
        [(2, JANUARY)],
    ):
        table.append(rows(*batch))
        expected |= batch
        assert collect_rows(table.read()) == sorted(expected.items())
    assert len(table.folders()[tables.NO_MONTH]) == 2


def test_draft_changes_are_visible_only_after_publish(warehouse, table, rows):
    outer = DraftWarehouse(warehouse)
    inner = DraftWarehouse(outer)
    inner.store("days", rows((4, MARCH)))
    inner.table("days").append(rows((5, MARCH)))
    assert collect_rows(outer.read("days")) == INITIAL_ROWS
    inner.publish()
    assert (collect_rows(outer.read("days"), "id"), collect_rows(table.read())) == (
        [(4,), (5,)],
        INITIAL_ROWS,
    )
    outer.publish()
    assert collect_rows(table.read(), "id") == [(4,), (5,)]


def test_draft_publish_fails_after_concurrent_write(warehouse, table, rows):
    draft = DraftWarehouse(warehouse)
    draft.store("days", rows((4, MARCH)))
    table.note({"writer": 2})
    with pytest.raises(ConcurrentWriteError):
        draft.publish()


def test_reader_keeps_snapshot_after_overwrite(table):
    snapshot_df = table.read()
    table.overwrite(snapshot_df.filter("id = 1"))
    assert collect_rows(snapshot_df) == INITIAL_ROWS
    assert collect_rows(table.read()) == INITIAL_ROWS[:1]


def test_interrupted_write_leaves_data_and_metadata_unchanged(table, rows, stop_before):
    stop_before("days")
    with pytest.raises(Stopped):
        table.append(rows((4, MARCH)), notes={"batch": 1})
    assert (collect_rows(table.read()), table.notes()) == (INITIAL_ROWS, {})


def test_append_rejects_schema_mismatch(table, rows):
    with pytest.raises(ValueError, match="columns"):
        table.append(rows((4, MARCH)).withColumn("id", lit("four")))


def test_repeated_appends_trigger_partition_compaction(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_MONTH", 2)
    for row_id in (10, 11, 12):
        table.append(rows((row_id, JANUARY)))
    assert len(table.folders()[201101]) <= 2
    assert collect_rows(table.read([201101]), "id") == [(1,), (10,), (11,), (12,)]


def test_create_and_drop_are_idempotent(table):
    table.create_if_missing(SCHEMA)
    assert collect_rows(table.read()) == INITIAL_ROWS
    table.drop_if_exists()
    table.drop_if_exists()
    with pytest.raises(MissingTableError):
        table.read()
    table.create_if_missing(SCHEMA)
    assert (table.read().columns, table.read().count()) == (["id", "day"], 0)


def test_record_returns_latest_version_after_each_write(spark, tmp_path):
    record = Record(spark, str(tmp_path))
    assert record.latest() == (0, {})
    for version in range(1, 20):
        record.write({"n": version})
        assert record.latest() == (version, {"n": version})


def test_record_rejects_write_based_on_stale_version(spark, tmp_path):
    record = Record(spark, str(tmp_path))
    record.write({"writer": 1}, after_version=0)
    with pytest.raises(ConcurrentWriteError):
        record.write({"writer": 2}, after_version=0)
    assert record.read() == {"writer": 1}


def test_scratch_cleanup_removes_only_files_created_in_scope(spark):
    def input_files_exist(df):
        return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())

    existing_df = materialize(spark.range(3))
    with passing_scratch(spark):
        temp_dfs = materialize_all(spark.range(3), spark.range(4))
        assert all(map(input_files_exist, temp_dfs))
    assert not any(map(input_files_exist, temp_dfs))
    assert input_files_exist(existing_df)

    def materialize_intermediate():
        temp_dfs.append(materialize(existing_df))
        return temp_dfs[-1]

    assert input_files_exist(
        materialize_with_cleanup(spark, materialize_intermediate)
    ) and not input_files_exist(temp_dfs[-1])


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_scratch_root(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:/shared/"})
        )
        == "hdfs:/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_cluster_session({}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
