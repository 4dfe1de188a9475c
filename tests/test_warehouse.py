"""Tests for atomic table writes and intermediate results stored in the shared scratch directory."""

from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from lakesteward.sources import warehouse as warehouse_module
from lakesteward.sources.paths import SharedPath
from lakesteward.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize_in_parent_scope,
    materialize,
    scratch_scope,
    shared_root,
)
from lakesteward.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows
from tests.support import read_files_recursively, killed_while_writing


def ids(df) -> list[int]:
    return sorted(row["id"] for row in df.collect())


def test_missing_table_raises_unless_a_schema_is_given(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read("absent")
    assert warehouse.table("absent").read(if_missing="id bigint").dtypes == [
        ("id", "bigint")
    ]
    assert warehouse.table_names() == []


def test_appends_accumulate_until_replace(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(2))
    table.append(spark.range(1, 3))
    snapshot_df = table.read()
    table.replace(snapshot_df.distinct())
    table.append(spark.range(9, 10))
    assert ids(table.read()) == [0, 1, 2, 9]
    assert ids(snapshot_df) == [0, 1, 1, 2]
    assert len(table.unused_folders()) == 2


def test_plain_parquet_seeds_table_and_is_not_modified(spark, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/plain/numbers.parquet")
    plain_files = read_files_recursively(tmp_path / "plain")
    table = Warehouse(
        spark, f"{tmp_path}/warehouse", plain_dir=f"{tmp_path}/plain"
    ).table("numbers")
    table.append(spark.range(5, 6))
    assert ids(table.read()) == [0, 1, 5]
    table.replace(table.read().where("id > 0"))
    assert ids(table.read()) == [1, 5]
    assert read_files_recursively(tmp_path / "plain") == plain_files


def test_uncommitted_write_is_ignored(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    with killed_while_writing("numbers"):
        table.replace(spark.range(7, 9), "second")
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(9).select(
                F.when(F.col("id") < 8, 1)
                .otherwise(F.raise_error("broken"))
                .alias("id")
            )
        )
    assert ids(table.read()) == [0, 1]
    assert ids(table.replace(spark.range(7, 9), "second")) == [7, 8]


def test_tagged_write_is_idempotent_and_preserves_metadata(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(2), "load-1", source="first")
    assert ids(table.append(spark.range(5), "load-1", source="second")) == [0, 1]
    table.append(spark.range(1))
    assert ids(table.read()) == [0, 0, 1]
    assert table.last_note("source") == "first"


def test_append_matches_columns_by_name_and_rejects_unknown_columns(spark, warehouse):
    table = warehouse.table("pairs")
    table.append(spark.sql("SELECT 1L AS id, 'a' AS label"))
    table.append(spark.sql("SELECT 'b' AS LABEL, 2 AS id"))
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])
    with pytest.raises(ValueError, match="extra"):
        table.append(spark.sql("SELECT 3L AS id, 'c' AS label, 0 AS extra"))


def test_replace_does_not_drop_rows_appended_since_the_read(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(2))
    deduplicated_df = table.read().distinct()
    warehouse.table("numbers").append(spark.range(5, 6))
    with pytest.raises(RuntimeError, match="another job"):
        table.replace(deduplicated_df)
    assert ids(table.replace(table.read().distinct())) == [0, 1, 5]


def test_write_fails_on_concurrent_commit(spark, warehouse):
    table = warehouse.table("numbers")
    df = spark.range(3)

    def write_with_concurrent_append(path: str) -> None:
        warehouse.table("numbers").append(spark.range(5, 6))
        df.write.parquet(path)

    writer = SimpleNamespace(
        options=lambda **_: writer, parquet=write_with_concurrent_append
    )
    with pytest.raises(RuntimeError, match="another job"):
        table.replace(SimpleNamespace(write=writer, schema=df.schema))
    assert ids(table.read()) == [5]


def test_long_commit_history_adds_few_file_operations(spark, warehouse, monkeypatch):
    table = warehouse.table("numbers")
    resolve = SharedPath._resolve
    operations = []
    table.append(spark.range(1), "first", description="kept")
    monkeypatch.setattr(
        SharedPath, "_resolve", lambda path: operations.append(path) or resolve(path)
    )

    def count_file_operations(tag: str) -> int:
        operations.clear()
        table.append(spark.range(1), tag)
        assert table.find("first").number == 1
        return len(operations)

    baseline_count = count_file_operations("second")
    marker_dir = Path(table.folder.uri, "_done")
    latest_commit = json.loads((marker_dir / "00000002").read_text())
    for version in range(3, 2_001):
        (marker_dir / f"{version:08d}").write_text(
            json.dumps(latest_commit | {"number": version})
        )
    assert count_file_operations("last") <= baseline_count + 22
    assert (table.version(), table.last_note("description"), ids(table.read())) == (
        2_001,
        "kept",
        [0, 0, 0],
    )


def test_auto_compaction_merges_small_files_and_preserves_tags(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "WRITES_PER_COMPACTION", 3)
    table = warehouse.table("numbers")
    for batch_id in [*range(8), 0]:
        table.append(spark.range(batch_id, batch_id + 1), f"batch-{batch_id}")
    assert ids(table.read()) == list(range(8))
    assert len(table.parts()) <= 3


def test_materialize_in_parent_scope_defers_cleanup_to_parent(spark):
    with scratch_scope():
        with scratch_scope():
            result_df = materialize_in_parent_scope(materialize(spark.range(2)))
        assert ids(result_df) == [0, 1]
    assert not Path(result_df.inputFiles()[0].removeprefix("file://")).exists()


def test_scope_discards_only_its_own_intermediate_results(spark):
    outer_df = materialize(spark.range(2))
    with scratch_scope():
        inner_path = Path(
            materialize(spark.range(2)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            inner_path.is_relative_to(shared_root(spark).removeprefix("file:"))
            and inner_path.exists()
        )
    assert not inner_path.exists()
    assert ids(outer_df) == [0, 1]


def test_cluster_requires_shared_checkpoint_directory():
    def make_fake_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_root(make_fake_session({CHECKPOINT_SETTING: "hdfs:///scratch"}))
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_root(make_fake_session({}))


def test_compaction_balances_skewed_files_across_tasks(spark, warehouse, monkeypatch):
    table = warehouse.table("digests")
    for start, end in ((0, 200_000), (200_000, 200_008)):
        table.append(
            spark.range(start, end, numPartitions=8).selectExpr(
                "id", "sha2(string(id), 256) AS hash"
            )
        )
    total_bytes = sum(file["length"] for file in table.data_files().collect())
    monkeypatch.setattr(warehouse_module, "SMALL_FILE_BYTES", total_bytes // 4)
    monkeypatch.setattr(warehouse_module, "TARGET_FILE_BYTES", total_bytes * 7 // 10)
    table.compact()
    compacted_sizes = [file["length"] for file in table.data_files().collect()]
    assert len(compacted_sizes) == 2 and max(compacted_sizes) <= total_bytes * 7 // 10
    assert table.read().columns == ["id", "hash"] and ids(table.read()) == list(
        range(200_008)
    )


def test_compaction_repeats_when_output_files_are_still_small(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "SMALL_FILE_BYTES", 2_000)
    monkeypatch.setattr(warehouse_module, "TARGET_FILE_BYTES", 8_000)
    table = warehouse.table("numbers")
    table.append(spark.range(0, 64, numPartitions=64))
    table.compact()
    assert table.data_files().count() == 1 and ids(table.read()) == list(range(64))


def test_large_file_dictionary_encodes_and_compresses_repeated_hashes(spark, warehouse):
    table = warehouse.table("history")
    num_hashes = 40_000
    df = spark.range(0, 6 * num_hashes, numPartitions=1)
    table.replace(df.selectExpr(f"sha2(string(id div 2 % {num_hashes}), 256) AS hash"))
    assert table.read().distinct().count() == num_hashes
    assert (
        sum(file["length"] for file in table.data_files().collect()) < 55 * num_hashes
    )
