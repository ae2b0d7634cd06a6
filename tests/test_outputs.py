"""Tests for output tables, scratch storage and concurrent actions."""

import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tenorline.errors import InputError
from tenorline.operators.reshape import literal_table
from tenorline.runtime.concurrency import (
    LazyEvaluationBase,
    run_concurrently,
    locked_cached_property,
)
from tenorline.runtime.folders import Folder
from tenorline.runtime.scratch import materialize, scratch_tables, get_shared_folder
from tenorline.sources.current import VersionedTable
from tenorline.sources.outputs import (
    Audit,
    DailyLoads,
    LoadTable,
    StageStore,
    format_load_id,
)
from tests.builders import EARLY, LATE, QUARTER_END, RUN_DATE, STAMP
from tests.support import fail_once_before_commit, rows, list_data_files

SCHEMA = "key string, value bigint"


def test_append_is_idempotent_and_preserves_earlier_loads(spark, tmp_path):
    table = LoadTable(spark, str(tmp_path), SCHEMA)
    assert rows(table.read()) == []
    for load_id, value in [("one", 1), ("two", 2), ("one", 99)]:
        table.append(literal_table(spark, [("a", value)], SCHEMA), load_id)
    assert rows(table.read()) == [("a", 1), ("a", 2)]


def test_uncommitted_load_is_not_visible_to_readers(spark, tmp_path, monkeypatch):
    table = LoadTable(spark, str(tmp_path), SCHEMA)
    df = literal_table(spark, [("a", 1)], SCHEMA)
    table.append(df, "one")
    fail_once_before_commit(monkeypatch, "load=two")
    with pytest.raises(OSError):
        table.append(df, "two")
    assert table.read().count() == spark.read.parquet(str(tmp_path)).count() == 1
    table.append(df, "two")
    assert table.read().count() == 2


def test_append_each_writes_all_loads_including_empty_ones(spark, tmp_path):
    table = LoadTable(spark, str(tmp_path), "value bigint")
    table.append_each(
        literal_table(spark, [("a", 1), ("b", 2), ("b", 3)], SCHEMA),
        "key",
        ["a", "b", "c"],
    )
    assert {name: rows(table.read([name])) for name in table.load_ids()} == {
        "a": [(1,)],
        "b": [(2,), (3,)],
        "c": [],
    }


def test_incremental_read_prunes_old_loads(spark, tmp_path):
    table = LoadTable(spark, str(tmp_path), "ingestion_ts timestamp_ntz")
    for load_ts in (EARLY, STAMP, LATE):
        table.append(
            literal_table(spark, [(load_ts,)], table.schema), format_load_id(load_ts)
        )
    incremental_df = table.read_after(STAMP)
    assert rows(incremental_df) == [(LATE,)]
    assert len(incremental_df.inputFiles()) == 1


def test_stages_have_audit_columns_and_are_reused_and_registered(spark, tmp_path):
    for load_ts in (STAMP, LATE):
        store = StageStore(
            spark,
            str(tmp_path),
            Audit.for_run(RUN_DATE, load_ts=load_ts),
            database="default",
        )
        store.keep("numbers", lambda: spark.range(1))
    assert rows(store.keep("numbers", pytest.fail)) == [
        (0, QUARTER_END, RUN_DATE, LATE)
    ]
    assert rows(spark.table("default.numbers").select("ingestion_ts")) == [
        (STAMP,),
        (LATE,),
    ]


def test_updates_replace_partitions_and_preserve_existing_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, col("key"))

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    table.replace(literal_table(spark, [("a", 1), ("b", 2)], SCHEMA), 0)
    initial_files = list_data_files(tmp_path)
    for _ in range(2):
        assert rows(
            table.merge(literal_table(spark, [("b", 10)], SCHEMA), 1, sum_by_key)
        ) == [("b", 12)]
    assert rows(table.read()) == [("a", 1), ("b", 12)]
    table.replace(
        literal_table(spark, [("c", 3)], SCHEMA), table.next_version(), complete=True
    )
    assert rows(table.read()) == [("c", 3)]
    assert rows(table.read(before=1)) == [("a", 1), ("b", 2)]
    assert initial_files < list_data_files(tmp_path)
    assert table.superseded() == []
    table.replace(literal_table(spark, [("c", 4)], SCHEMA), table.next_version())
    assert [path[-1] for path in table.superseded()] == ["0", "1"]


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_shared_folder(spark) in path for path in materialized_df.inputFiles()
    )


def test_scratch_context_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "numbers")
    with scratch_tables(spark) as materialize_scratch:
        files = materialize_scratch(outer_df, "copy").inputFiles()
    assert files and not any(Folder(spark, path).exists() for path in files)
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_shared_stage_is_built_once(spark):
    builds = []

    class Stages(LazyEvaluationBase):
        @locked_cached_property
        def shared(self):
            time.sleep(0.1)
            builds.append("shared")
            return 1

        left = locked_cached_property(lambda self: self.shared + 1)
        right = locked_cached_property(lambda self: self.shared + 2)

    stages = Stages()
    stages.spark = spark
    assert stages.gather("left", "right") == [2, 3]
    assert builds == ["shared"]


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: finished.append(time.sleep(0.1)))
    assert finished


def test_read_days_prunes_other_day_partitions(spark, tmp_path):
    table = DailyLoads(spark, str(tmp_path), "load_day date, value int")
    for load_id, days in {"a": [RUN_DATE, None], "b": [RUN_DATE], "c": [None]}.items():
        batch = literal_table(
            spark, [(day, ord(load_id)) for day in days], table.schema
        )
        affected_days = [
            table.append_days(batch, "load_day", load_id) for _ in range(2)
        ]
    assert rows(table.read_days(affected_days[1], lambda load_id: load_id < "c")) == [
        (None, ord("a"))
    ]
    run_date_df = table.read_days([str(RUN_DATE)], lambda load_id: True)
    assert run_date_df.count() == 2 and all(
        f"day={RUN_DATE}" in file for file in run_date_df.inputFiles()
    )


def test_versioned_table_read_lists_only_root_folder(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, col("key"))
    calls = []
    original = Folder.names
    for version, key in enumerate("aba"):
        table.replace(literal_table(spark, [(key, version)], SCHEMA), version)
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder, prefix: calls.append(folder.path) or original(folder, prefix),
    )
    assert rows(table.read()) == [("a", 2), ("b", 1)]
    assert calls == [str(tmp_path)]
