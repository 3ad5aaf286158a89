"""Multi-table commits are atomic, and earlier snapshots remain readable."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.shops import bag
from tillwork.sources import scratch
from tillwork.sources.commits import (
    Append,
    Replace,
    ReplacePartitions,
    TableSet,
    publish,
)
from tillwork.sources.partitions import by_hash


def numbers(spark, start, end, label):
    return spark.range(start, end, numPartitions=1).withColumn("label", F.lit(label))


def test_failed_write_commits_no_tables(spark, tmp_path):
    tables = publish(TableSet(spark, tmp_path), first=numbers(spark, 0, 2, "old"))
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("string").alias("label")
    )
    with pytest.raises(PySparkException):
        publish(tables, first=numbers(spark, 0, 9, "new"), second=failing_df)
    reopened = TableSet(spark, tmp_path)
    assert bag(reopened.read("first")) == bag([(0, "old"), (1, "old")])
    assert "second" not in reopened
    assert len(reopened.unused_folders()) == 1


def test_reader_keeps_snapshot_and_stale_commit_is_rejected(spark, tmp_path):
    tables = publish(TableSet(spark, tmp_path), first=numbers(spark, 0, 1, "old"))
    stale_tables = TableSet(spark, tmp_path)
    tables.commit({"first": Append(numbers(spark, 1, 2, "new"))}, {"note": 1})
    assert bag(stale_tables.read("first")) == bag([(0, "old")])
    with pytest.raises(FileExistsError):
        stale_tables.commit({}, {"note": 2})
    reopened = TableSet(spark, tmp_path)
    assert (reopened.read("first").count(), reopened.notes) == (2, {"note": 1})


def test_schema_mismatch_and_unknown_table_raise_errors(spark, tmp_path):
    tables = publish(TableSet(spark, tmp_path), first=numbers(spark, 0, 1, "old"))
    with pytest.raises(ValueError):
        tables.commit({"first": Append(spark.range(1))})
    with pytest.raises(KeyError):
        tables.read("second")


def test_upsert_rewrites_only_affected_partitions_and_keeps_single_scan(
    spark, tmp_path
):
    tables = TableSet(spark, tmp_path)
    partitioning = by_hash("id", 8)
    tables.commit({"items": partitioning.whole(numbers(spark, 0, 100, "base"))})
    expected = dict.fromkeys(range(100), "base")
    for start_id in range(98, 101):
        previous_folders = set(tables.folders("items"))
        updates_df = numbers(spark, start_id, start_id + 2, str(start_id))
        tables.commit({"items": partitioning.upsert(tables, "items", updates_df, "id")})
        expected |= dict.fromkeys(range(start_id, start_id + 2), str(start_id))
        assert len(previous_folders & set(tables.folders("items"))) >= 6
    items_df = TableSet(spark, tmp_path).read("items").select("id", "label")
    assert bag(items_df) == bag(expected.items())
    assert items_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_first_upsert_migrates_table_to_new_partitioning(spark, tmp_path):
    tables = publish(TableSet(spark, tmp_path), items=spark.range(3))
    for num_buckets in (2, 3):
        write = by_hash("id", num_buckets).upsert(
            tables, "items", numbers(spark, 2, 4, "new"), "id"
        )
        tables.commit({"items": write})
        items_df = tables.read("items").select("id", "label")
        assert bag(items_df) == bag([(0, None), (1, None), (2, "new"), (3, "new")])


def test_partitions_can_be_overwritten_and_cleared_individually(spark, tmp_path):
    tables = TableSet(spark, tmp_path)
    tables.commit({"items": Replace(numbers(spark, 0, 3, "old"), "id")})
    write = ReplacePartitions(
        numbers(spark, 2, 3, "new"), ["1", "2"], tables.files("items")
    )
    tables.commit({"items": write})
    assert bag(TableSet(spark, tmp_path).read("items")) == bag([(0, "old"), (2, "new")])
    assert sorted(Path(folder).name for folder in tables.unused_folders()) == [
        "id=1",
        "id=2",
    ]
    tables.commit({"items": Replace(numbers(spark, 7, 8, "whole"))})
    assert bag(tables.read("items")) == bag([(7, "whole")])
    assert TableSet(spark, tmp_path, version=1).read("items").count() == 3


def test_table_can_be_linked_without_copying_data(spark, tmp_path):
    source = TableSet(spark, tmp_path / "first shop")
    target = TableSet(spark, tmp_path / "second")
    source.commit({"items": Replace(numbers(spark, 0, 2, "old"), "id")})
    target.commit({"items": source.link_to("items")})
    assert bag(TableSet(spark, target.root).read("items")) == bag(
        [(0, "old"), (1, "old")]
    )
    assert not target.unused_folders() and not (tmp_path / "second" / "items").exists()


def test_scratch_uses_checkpoint_dir_and_step_deletes_only_its_own_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.CHECKPOINT_CONF_KEY, str(tmp_path))
    retained_df = scratch.materialize(session.range(3))
    with scratch.scratch_step(session):
        files = scratch.materialize(session.range(3)).inputFiles()
        temp_file = Path(files[0].removeprefix("file://"))
        assert temp_file.is_relative_to(tmp_path) and temp_file.exists()
    assert not temp_file.exists()
    assert retained_df.count() == 3
