"""Tests for table publishing and scratch storage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error

from tests.comparing import assert_rows_equal
from tillwise import read_shop, scratch
from tillwise.session import fork, map_concurrently
from tillwise.sources import tables
from tillwise.sources.literals import create_literal_df
from tillwise.sources.tables import TableFolder, TableWrite, WriteError


@pytest.fixture
def folder(spark, tmp_path) -> TableFolder:
    return TableFolder(spark, str(tmp_path / "some place"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(
        spark, rows, "key string, value int"
    ).coalesce(1)


def reopen_folder(catalog: TableFolder) -> TableFolder:
    return TableFolder(catalog.spark, catalog.root)


def test_failed_write_publishes_no_tables(folder, pairs):
    folder.publish(TableWrite("a", pairs(("old", 1))), run=1)
    failing_df = folder.spark.range(1).select(
        raise_error("broken").cast("int").alias("value")
    )
    with pytest.raises(WriteError) as exc_info:
        folder.publish(
            TableWrite("a", pairs(("new", 2))), TableWrite("b", failing_df), run=2
        )
    assert exc_info.value.table == "b"
    assert (reopen_folder(folder).names, reopen_folder(folder).notes) == (
        ["a"],
        {"run": 1},
    )
    assert_rows_equal(reopen_folder(folder).read("a"), [("old", 1)])


def test_reader_keeps_its_snapshot_after_later_writes(folder, pairs):
    snapshot_df = folder.save("t", pairs(("old", 1)))
    folder.publish(TableWrite("t", pairs(("new", 2))))
    folder.publish(TableWrite("t", pairs(("more", 3)), append=True))
    assert_rows_equal(snapshot_df, [("old", 1)])
    assert_rows_equal(reopen_folder(folder).read("t"), [("new", 2), ("more", 3)])
    assert_rows_equal(folder.spark.read.parquet(*folder.superseded()), [("old", 1)])


def test_reads_all_appends_with_bounded_manifest_size(folder, pairs, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LISTED_APPENDS", 2)
    rows = [("k", n) for n in range(6)]
    for row in rows:
        folder.publish(TableWrite("t", pairs(row), append=True))
    assert_rows_equal(reopen_folder(folder).read("t"), rows)
    assert not folder.superseded()
    assert (
        max(Path(folder.root).glob("_manifests/*.json"))
        .read_text()
        .count("table_version")
        == 2
    )


def test_stale_writer_is_rejected(folder, pairs):
    stale_catalog = reopen_folder(folder)
    folder.save("t", pairs(("first", 1)))
    with pytest.raises(FileExistsError):
        stale_catalog.save("t", pairs(("second", 2)))


def test_overwrites_only_specified_partitions(folder, pairs):
    folder.publish(
        TableWrite("t", pairs(("a=/b", 1), ("kept", 2), (None, 3)), partition_by="key")
    )
    folder.publish(
        TableWrite("t", pairs((None, 4)), partition_by="key", partitions=["a=/b", None])
    )
    assert_rows_equal(folder.read("t"), [("kept", 2), (None, 4)])
    assert_rows_equal(folder.read("t", [None]), [(None, 4)])
    assert_rows_equal(folder.read("t", ["absent"]), [])


def test_upserts_update_and_delete_keys_across_compaction(folder, pairs, monkeypatch):
    monkeypatch.setattr(tables, "MAX_UPSERT_LAYERS", 3)
    expected = {}
    for changes in (
        {"a": 1, "b": 1},
        {"a": 0, "c": None},
        {"a": 3, "b": 0},
        {"c": 4},
        {"b": 5},
    ):
        changes_df = pairs(*changes.items())
        folder.publish(
            TableWrite("t", changes_df, upsert_key="key", delete_when="value = 0")
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value != 0
        }
        assert_rows_equal(reopen_folder(folder).read("t"), expected.items())
    assert len(folder.folders("t")) == 2


def test_scratch_scope_deletes_only_its_own_files(spark):
    def get_input_paths(df) -> list[Path]:
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    unscoped_paths = get_input_paths(scratch.materialize(spark.range(3)))
    with scratch.scope(spark):
        scoped_paths = get_input_paths(
            map_concurrently(spark, scratch.materialize, [spark.range(3)])[0]
        )
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    assert unscoped_paths and all(
        path.exists() and checkpoint_dir in path.parents for path in unscoped_paths
    )
    assert scoped_paths and not any(path.exists() for path in scoped_paths)


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "a.setting.that.is.not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors"):
        scratch.materialize(spark.range(1))


def test_preserves_user_spark_config(configured, golden_store):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session = configured({conf_key: "false"})
    read_shop(session, golden_store)
    assert session.conf.get(conf_key) == fork(session).conf.get(conf_key) == "false"
