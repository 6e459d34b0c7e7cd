"""Tests for stored tables, folders and scratch folders."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.helpers import to_sorted_tuples
from turnwise.storage import tables
from turnwise.storage.files import write_files
from turnwise.storage.folders import Folder
from turnwise.storage.scratch import scratch_folder
from turnwise.storage.tables import StoredTable


def pairs(spark, values):
    return spark.sql(f"VALUES {values} AS t(key, value)")


@pytest.fixture(params=["tmp_path", "remote_path"])
def folder(request, spark):
    return Folder.at(spark, request.getfixturevalue(request.param))


def test_upsert_replaces_or_deletes_all_rows_per_key(spark, folder, tmp_path):
    table = StoredTable(spark, folder / "a table")
    table.upsert(pairs(spark, "(1, 'a'), (1, 'b'), (2, 'c'), (3, 'd')"), ["key"])
    first_snapshot_df = table.read()
    table.upsert(
        pairs(spark, "(1, 'e'), (4, 'f'), (5, 'g')"),
        ["key"],
        scope=pairs(spark, "(2, '')"),
    )
    table.upsert(
        pairs(spark, "(4, 'h')"), ["key"], scope=pairs(spark, "(4, ''), (5, '')")
    )
    assert to_sorted_tuples(table.read()) == [(1, "e"), (3, "d"), (4, "h")]
    assert len(to_sorted_tuples(first_snapshot_df)) == 4
    table.compact()
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "a table/table_version=4"))
    ) == [(1, "e"), (3, "d"), (4, "h")]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr(
                "IF(id = 8, raise_error('made-up failure'), id) AS id"
            )
        )
    assert table.read().count() == 3
    assert table.replace(table.read().filter("id > 0")).count() == 2


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path / "nothing").read()


def test_repeated_upserts_trigger_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "UPSERTS_PER_COMPACTION", 2)
    table = StoredTable(spark, tmp_path)
    for values in ("(1, 'a'), (2, 'b')", "(2, 'c')", "(3, 'd')"):
        table.upsert(pairs(spark, values), ["key"])
    assert all("table_version=4" in file for file in table.read().inputFiles())
    assert to_sorted_tuples(table.read()) == [(1, "a"), (2, "c"), (3, "d")]


def test_write_files_round_trip(spark, folder):
    write_files(
        spark.sql("SELECT 'a b/é.json' AS file, binary('[1]') AS content"),
        folder / "files",
        "file",
    ).collect()
    output_folder = folder / "files/a b"
    assert (
        output_folder.entries() == [("é.json", True)] and (folder / "files").size() == 3
    )
    assert (
        output_folder.read_json("é.json"),
        output_folder.read_json("missing.json"),
    ) == ([1], None)


def test_dispose_removes_only_folders_created_by_this_process(folder, tmp_path):
    (tmp_path / "theirs").mkdir()
    for name in ("theirs", "ours"):
        (folder / name).create_disposable().dispose()
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "x")
    second = scratch_folder(spark, "x")
    assert (
        first.uri.startswith(f"file:{spark.conf.get('spark.checkpoint.dir')}/")
        and first.uri != second.uri
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "x")
