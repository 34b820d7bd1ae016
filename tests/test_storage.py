"""Tests for versioned outputs, snapshots, keyed tables and scratch space."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.support import collect_tuples
from vouchbook.storage.scratch import ScratchFolder, get_checkpoint_folder
from vouchbook.storage.snapshots import Snapshots
from vouchbook.storage.versions import (
    VersionedFolder,
    publish,
    read_published,
    find_unreferenced_parts,
)


def inject_failure(df):
    return df.where(assert_true(col("id") < 2).isNull())


def test_republish_replaces_all_partitions_without_deleting_old_files(spark, tmp_path):
    root = str(tmp_path)
    months_df = spark.createDataFrame([("01", 1), ("02", 2)], "month string, value int")
    first_path = publish(months_df, root, ["month"])
    publish(months_df.where("value = 1"), root, ["month"])
    assert collect_tuples(read_published(spark, root)) == [("01", 1)]
    assert find_unreferenced_parts(spark, root) == [first_path]
    assert Path(first_path, "month=02").exists()


def test_failed_write_preserves_previous_version(spark, tmp_path):
    publish(spark.range(1), str(tmp_path))
    with pytest.raises(PySparkException):
        publish(inject_failure(spark.range(3)), str(tmp_path))
    assert collect_tuples(read_published(spark, str(tmp_path))) == [(0,)]


def test_reading_an_unpublished_folder_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))


def test_latest_returns_last_commit_and_conflicting_commit_is_rejected(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    version = None
    for part_number in range(1, 20):
        version = folder.commit(version, [f"part-{part_number}"])
        assert folder.latest() == version
    with pytest.raises(FileExistsError):
        folder.commit(folder.version(18), ["part-late"])


def test_snapshot_atomically_overwrites_only_its_own_date(spark, tmp_path):
    snapshots = Snapshots(spark, str(tmp_path))
    df = spark.range(3)
    days = [date(2024, 3, day) for day in (13, 14, 15)]
    assert snapshots.read("a", df.schema).isEmpty()
    for day in days[:2]:
        assert snapshots.publish(day, {"a": df.limit(1), "b": df}) == {"a": 1, "b": 3}
    snapshots.publish(days[1], {"a": df.limit(0)})
    for day in (days[0], days[2]):
        with pytest.raises(PySparkException):
            snapshots.publish(day, {"a": df, "b": inject_failure(df)})
    assert collect_tuples(snapshots.read("a", df.schema)) == [(days[0], 0)]
    assert [snapshots.is_finished(day, "b") for day in days] == [True, False, False]


def test_scratch_is_created_under_checkpoint_folder_and_removed_on_exit(spark):
    with ScratchFolder(spark, "test") as scratch:
        staged = scratch.stage(spark.range(5), odd="count_if(id % 2 = 1)")
        staged_file = Path(staged.rows.inputFiles()[0].removeprefix("file://"))
        assert staged.counts == {"rows": 5, "odd": 2}
        assert staged_file.is_relative_to(
            get_checkpoint_folder(spark).removeprefix("file:")
        )
    assert not staged_file.exists()


def test_checkpoint_folder_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
