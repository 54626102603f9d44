"""Test the store's publishing, snapshot isolation and incremental writes."""

import shutil
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tests.support import assert_same_rows, collect_tuples, count_input_rows
from tillhouse import scratch
from tillhouse.errors import ConcurrentWriteError, MissingTablesError, TillhouseError
from tillhouse.schema import DATA_SOURCES
from tillhouse.session import scoped_settings
from tillhouse.sources.store import Store


def publish(store, **tables):
    draft = store.draft()
    for name, df in tables.items():
        draft.replace(name, df)
    return draft.publish()


def test_draft_is_not_visible_until_published(spark, store):
    first_snapshot = publish(store, numbers=spark.range(1))
    draft = store.draft()
    draft.append("numbers", spark.range(5, 7))
    draft.replace("others", spark.range(4))
    names = ["numbers", "others"]
    assert draft.row_counts(names) == {"numbers": 3, "others": 4}
    assert store.snapshot().row_counts(names) == {"numbers": 1, "others": 0}
    draft.publish()
    assert store.snapshot().row_counts(names) == {"numbers": 3, "others": 4}
    assert first_snapshot.row_counts(names) == {"numbers": 1, "others": 0}


def test_snapshot_resolves_latest_version(store):
    for version in range(18):
        assert store.snapshot().version == version
        store.draft().publish()


def test_concurrent_writes_conflict_only_on_same_table(store):
    first = store.draft()
    unrelated = store.draft()
    conflicting = store.draft()
    first.create("a", "id int")
    unrelated.create("b", "id int")
    conflicting.create("a", "name string")
    first.publish()
    unrelated.publish()
    with pytest.raises(ConcurrentWriteError):
        conflicting.publish()
    columns = {name: df.columns for name, df in store.snapshot().items()}
    assert columns == {"a": ["id"], "b": ["id"]}


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(MissingTablesError, match="has no table orders"):
        store.snapshot()["orders"]


def test_append_matches_columns_by_name_and_preserves_stored_types(spark, store):
    publish(store, pairs=spark.sql("SELECT 1L AS id, 'a' AS name"))
    draft = store.draft()
    draft.append("pairs", spark.sql("SELECT 'b' AS name, 2 AS id"))
    assert_same_rows(draft.publish()["pairs"], [(1, "a"), (2, "b")])


def test_upsert_rewrites_only_files_with_matching_keys(spark, store):
    before = publish(
        store, pairs=spark.range(0, 8, 1, 4).selectExpr("id", "'old' AS name")
    )
    draft = store.draft()
    draft.upsert(
        "pairs", spark.sql("VALUES ('new', 3L), ('new', 20L) AS t(name, id)"), "id"
    )
    after = draft.publish()["pairs"]
    assert_same_rows(
        after, [(n, "new" if n in (3, 20) else "old") for n in (*range(8), 20)]
    )
    assert len(set(before["pairs"].inputFiles()) & set(after.inputFiles())) == 3
    assert store.snapshot().unused_folders() == []


def test_last_key_tracks_appends_and_replacements_without_rescanning(spark, store):
    def create_sources(start, end):
        return (
            spark.range(start, end)
            .selectExpr("id", "''", "''")
            .toDF(*DATA_SOURCES.columns)
        )

    name, draft = DATA_SOURCES.name, store.draft()
    draft.replace(name, create_sources(1, 100))
    assert draft.last_key(name) == 99
    draft.append(name, create_sources(200, 203))
    draft.publish()
    draft = store.draft()
    assert count_input_rows(spark, lambda: draft.last_key(name)) == 3
    assert draft.last_key(name) == 202
    draft.replace(name, create_sources(1, 5))
    assert draft.last_key(name) == 4


def test_store_copied_without_unused_folders_is_complete(spark, store, tmp_path):
    publish(store, numbers=spark.range(1))
    unused = publish(store, numbers=spark.range(2)).unused_folders()
    assert len(unused) == 1
    ignore_unused = shutil.ignore_patterns(Path(unused[0]).name)
    shutil.copytree(
        urlparse(store.location).path, tmp_path / "copy", ignore=ignore_unused
    )
    copied_df = Store(spark, str(tmp_path / "copy")).snapshot()["numbers"]
    assert sorted(collect_tuples(copied_df)) == [(0,), (1,)]
    assert all("/copy/" in file for file in copied_df.inputFiles())


def test_scratch_tables_are_written_to_session_shared_folder(spark):
    shared_folder = spark.conf.get(scratch.SHARED_FOLDER_SETTING, None) or "tillhouse-"
    assert all(
        shared_folder in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_path_raises_on_cluster_without_shared_folder():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(TillhouseError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.scratch_path(mock_spark, "table")


def test_scoped_settings_are_restored(spark):
    with scoped_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.tillhouse.x": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.tillhouse.x", None) is None
