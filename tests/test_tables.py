"""Tests for stored tables and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.helpers import Stop, assert_rows_equal, crash_on_write, create_df, rows
from webtally.runtime import Workspace, materialize, run_concurrently, get_shared_root
from webtally.sources.folds import keep_latest_row, keep_latest_version, sum_by_key
from webtally.sources.tables import MergedTable, Table

SCHEMA = "key string, amount bigint"


@pytest.fixture
def batch(spark):
    return lambda *records: create_df(spark, SCHEMA, records)


def test_replace_supersedes_earlier_commits_without_deleting_files(
    spark, tmp_path, batch
):
    path = str(tmp_path / "a folder, with=odd signs")
    table = Table(spark, path)
    table.append(batch(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.union(snapshot_df))
    table.append(batch(("b", 2)))
    assert_rows_equal(Table(spark, path).read(), [("a", 1), ("a", 1), ("b", 2)])
    assert (
        rows(snapshot_df)
        == rows(spark.read.parquet(*table.superseded_folders()))
        == [("a", 1)]
    )


def test_interrupted_write_is_not_committed(spark, folder, batch, monkeypatch):
    crash_on_write(monkeypatch, 2)
    Table(spark, folder).append(batch(("a", 1)), "first")
    with pytest.raises(Stop):
        Table(spark, folder).append(batch(("b", 2)), "in/2.csv")
    assert rows(Table(spark, folder).read()) == [("a", 1)]
    for _ in range(2):
        Table(spark, folder).append(batch(("b", 2)), "in/2.csv")
    assert_rows_equal(Table(spark, folder).read(), [("a", 1), ("b", 2)])


def test_append_conforms_rows_to_table_schema(spark, folder, batch):
    Table(spark, folder).append(batch(("a", 1)))
    Table(spark, folder).append(create_df(spark, "amount int, key string", [(2, "b")]))
    assert_rows_equal(Table(spark, folder).read(), [("a", 1), ("b", 2)])


def test_unwritten_table_reads_as_empty_only_with_known_schema(spark, folder):
    assert rows(Table(spark, folder, SCHEMA).read()) == []
    with pytest.raises(FileNotFoundError):
        Table(spark, folder).read()


@pytest.mark.parametrize("compact_after", [1, 24])
@pytest.mark.parametrize(
    ("fold", "expected"),
    [
        (sum_by_key(["key"]), [("a", 9), (None, 4)]),
        (keep_latest_row(["key"]), [("a", 2), (None, 3)]),
        (keep_latest_row(["key"], ["amount"]), [("a", 5), (None, 3)]),
        (keep_latest_version(["key"]), [("a", 2), ("a", 2), (None, 3)]),
    ],
)
def test_merge_returns_same_rows_with_and_without_compaction(
    spark, folder, batch, fold, expected, compact_after
):
    table = MergedTable(spark, folder, fold, compact_after=compact_after)
    for changes_df in (
        batch(("a", 5), (None, 1)),
        batch(("a", 2), ("a", 2)),
        batch((None, 3)),
    ):
        table.merge(changes_df)
    assert_rows_equal(table.read(), expected)
    assert len(table.live_commits()) == min(compact_after, 3)


def test_pack_bounds_live_commits_and_preserves_rows_and_tags(spark, folder, batch):
    table = Table(spark, folder)
    for batch_id in [*range(20), 0, 7]:
        table.append(batch(("a", batch_id)), f"batch-{batch_id}")
        table.pack(fan_in=3)
        assert (
            len(list(Path(folder, "_markers").glob("[!.]*")))
            == len(table.live_commits())
            <= 6
        )
    assert_rows_equal(
        Table(spark, folder).read(), [("a", batch_id) for batch_id in range(20)]
    )


def test_workspace_deletes_only_its_own_tables(spark, batch):
    external_df = materialize(batch(("a", 1)))
    with Workspace(spark, "test") as workspace:
        workspace_df = workspace.store(external_df)
        assert rows(workspace_df) == [("a", 1)]
    assert not Path(
        workspace_df.inputFiles()[0].removeprefix("file://")
    ).exists() and rows(external_df) == [("a", 1)]


def test_intermediate_tables_are_written_under_shared_root(spark, batch):
    root = Path(get_shared_root(spark).removeprefix("file:")).as_uri()
    assert all(
        file.startswith(root) for file in materialize(batch(("a", 1))).inputFiles()
    )


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: None, lambda: 1 / 0)
