"""Test table storage and scratch directories."""

import shutil
from collections import Counter
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from probelake.sources import store
from probelake.sources.filesystem import Folder
from probelake.sources.scratch import materialize, scratch_folder, scratch_scope
from probelake.sources.store import KeyedTable, Table
from tests.building import frame
from tests.comparing import collect_rows
from tests.stopping import Stopped, stop_once_per_write

SCHEMA = "name string, count bigint"


def test_append_is_atomic_and_idempotent_per_label(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    df = frame(spark, SCHEMA, [("a", 1)])
    with stop_once_per_write(), pytest.raises(Stopped):
        table.append(df, "first")
    assert table.read().isEmpty() and not table.has("first")
    for label in ("first", "first", "second"):
        table.append(df, label)
    assert collect_rows(table.read()) == {("a", 1): 2}
    assert collect_rows(table.read("second")) == {("a", 1): 1}


@pytest.mark.parametrize("fan_in", [2, 8])
def test_keyed_table_returns_latest_version_per_key(
    spark, tmp_path, monkeypatch, fan_in
):
    monkeypatch.setattr(store, "FAN_IN", fan_in)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.merge(
        frame(spark, SCHEMA, [("kept", 1), ("changed", 1), ("gone", 1), ("back", 1)])
    )
    table.revise(
        table.read(),
        frame(spark, SCHEMA, [("kept", 1), ("changed", None), ("added", 1)]),
    )
    for _ in range(2):
        table.accumulate(
            frame(spark, SCHEMA, [("added", 2), ("added", 3), ("back", 7)]),
            "once",
            count=F.sum,
        )
    assert collect_rows(table.read()) == Counter(
        [("kept", 1), ("changed", None), ("added", 6), ("back", 7)]
    )
    assert collect_rows(table.read(before="once")) == Counter(
        [("kept", 1), ("changed", None), ("added", 1)]
    )


def test_removing_superseded_folders_preserves_rows_deletes_and_labels(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "FAN_IN", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name", "count"])
    for batch_id in range(7):
        changes = [("a", batch_id, False), ("a", batch_id - 4, True)]
        table.merge(
            frame(spark, f"{SCHEMA}, deleted boolean", changes), f"batch-{batch_id}"
        )
    assert len(superseded := table.superseded()) == 5
    for folder in superseded:
        shutil.rmtree(folder)
    assert all(
        table.has(f"batch-{batch_id}") for batch_id in range(7)
    ) and not table.has("batch-7")
    assert collect_rows(table.read(), "count") == Counter(zip([3, 4, 5, 6]))
    key_ranges = frame(
        spark,
        "name string, low bigint, high bigint",
        [("a", None, 3), ("a", 6, None), ("b", None, None)],
    )
    assert collect_rows(table.read(keys=key_ranges), "count") == Counter(zip([3, 6]))


def test_path_accesses_per_batch_do_not_grow_with_write_history(spark, tmp_path):
    def count_path_accesses(num_prior_writes: int) -> int:
        folder = tmp_path / str(num_prior_writes)
        for write_id in range(1, num_prior_writes + 1):
            (folder / f"keyed/changes/write={write_id}").mkdir(parents=True)
            (folder / f"plain/write={write_id}").mkdir(parents=True)
        keyed_table = KeyedTable(spark, f"{folder}/keyed", SCHEMA, ["name"])
        df = frame(spark, SCHEMA, [("a", 1)])
        with (
            patch.object(
                Folder, "holds", autospec=True, side_effect=Folder.holds
            ) as holds_spy,
            patch.object(
                Table, "scan", autospec=True, side_effect=Table.scan
            ) as scan_spy,
        ):
            Table(spark, f"{folder}/plain", SCHEMA).append(df, "next")
            keyed_table.accumulate(df, "next", count=F.sum)
        return holds_spy.call_count + sum(
            len(call.args[1]) for call in scan_spy.call_args_list
        )

    assert count_path_accesses(4098) == count_path_accesses(10)


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "someone else's").touch()
    with scratch_scope():
        assert all(
            str(tmp_path) in path for path in materialize(session.range(3)).inputFiles()
        )
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(session, "rows")
