from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shelflink.concurrency import run_concurrently
from shelflink.storage.keyed_table import KeyedTable
from shelflink.storage.paths import SharedPath
from shelflink.storage.scratch import (
    IterationCheckpointer,
    materialize,
    scratch_scope,
    shared_root,
)
from shelflink.storage.versions import current_version, new_version, run_once
from tests.support.results import assert_rows_equal, read_published

SCHEMA = "key string, n bigint"


def counts(spark, **values):
    return spark.createDataFrame(list(values.items()), SCHEMA)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def input_files_exist(df):
        return all(SharedPath(spark, file).exists() for file in df.inputFiles())

    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_dfs = run_concurrently(
            spark, lambda: materialize(outer_df), lambda: materialize(outer_df)
        )
        assert all(map(input_files_exist, inner_dfs))
    assert input_files_exist(outer_df) and not any(map(input_files_exist, inner_dfs))


def test_checkpointer_retains_only_latest_iteration(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.write(spark.range(3))
    files = first_df.inputFiles()
    assert checkpointer.write(first_df).count() == 3 and not any(
        SharedPath(spark, file).exists() for file in files
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_run_leaves_current_version_unchanged(spark, tmp_path):
    root = str(tmp_path / "out")
    assert current_version(spark, root) is None
    with new_version(spark, root) as first_version:
        assert current_version(spark, root) is None
    with pytest.raises(InterruptedError), new_version(spark, root) as failed_version:
        raise InterruptedError
    assert current_version(spark, root) == first_version
    with new_version(spark, root) as third_version:
        assert third_version not in (first_version, failed_version)
    assert current_version(spark, root) == third_version


def test_run_once_skips_finished_work(spark, tmp_path):
    calls = []
    output_dirs = [run_once(spark, str(tmp_path), calls.append) for _ in range(2)]
    assert output_dirs == calls * 2


def test_run_once_rejects_different_inputs(spark, tmp_path):
    run_once(spark, str(tmp_path), str, ["/inbox/may"])
    with pytest.raises(ValueError, match="other input folders"):
        run_once(spark, str(tmp_path), str, ["/inbox/june"])


def test_upserts_and_deletes_persist_across_rewrites(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], n_partitions=2)
    assert table.read().isEmpty()
    expected = {}
    for upserts, deletes in [
        ({"a": 1, "b": 1}, ""),
        ({"c": 2}, "a"),
        ({"a": 3}, "ab"),
        ({"c": 4}, "z"),
        ({}, "c"),
    ]:
        table.upsert(
            counts(spark, **upserts), remove=counts(spark, **dict.fromkeys(deletes))
        )
        expected = {
            key: n for key, n in expected.items() if key not in deletes
        } | upserts
        assert_rows_equal(table.read(), expected.items())
        assert len(table.read().inputFiles()) <= 2


def test_bucketing_is_preserved_across_upserts(spark, tmp_path):
    expected = dict.fromkeys("abcdefgh", 1)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], n_partitions=4)
    table.replace(counts(spark, **expected), n_buckets=12)
    for upserts, deletes in [({"a": 2}, ""), ({"b": 3, "z": 3}, "cd")]:
        table.upsert(
            counts(spark, **upserts), remove=counts(spark, **dict.fromkeys(deletes))
        )
        expected = {
            key: n for key, n in expected.items() if key not in deletes
        } | upserts
        assert_rows_equal(table.read(), expected.items())
        assert_rows_equal(
            table.matching(counts(spark, **dict.fromkeys("abcdefghyz"))),
            expected.items(),
        )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_initial_upsert_deduplicates_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(counts(spark, a=2).union(counts(spark, a=2)))
    assert_rows_equal(table.read(), [("a", 2)])


def test_current_data_files_contain_only_live_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], n_partitions=2)
    table.replace(counts(spark, a=1, b=1, c=1))
    previous_snapshot_df = table.read()
    table.upsert(
        counts(spark, a=2).union(counts(spark, a=2)), remove=counts(spark, b=1)
    )
    assert_rows_equal(
        spark.read.parquet(*table.read().inputFiles()), [("a", 2), ("c", 1)]
    )
    assert_rows_equal(previous_snapshot_df, [("a", 1), ("b", 1), ("c", 1)])


def test_small_batch_reads_and_writes_only_affected_partition(spark, tmp_path):
    def sum_counts(df):
        return df.groupBy("month", "key").agg(F.sum("n").alias("n"))

    initial_df = spark.range(1200).selectExpr(
        "id % 12 AS month", "id AS key", "1L AS n"
    )
    table = KeyedTable(
        spark, str(tmp_path), initial_df.schema, ["month", "key"], ["month"]
    )
    table.replace(initial_df)
    batch_df = initial_df.filter("key IN (5, 17)")

    assert (
        len(table.matching(batch_df).inputFiles()) == 1 < len(table.read().inputFiles())
    )
    for _ in range(3):
        table.accumulate(batch_df, sum_counts)
        assert len(list(read_published(spark, tmp_path).glob("rows/*/*.parquet"))) == 1
    assert_rows_equal(
        table.read(),
        [(key % 12, key, 4 if key in (5, 17) else 1) for key in range(1200)],
    )


def test_failed_upsert_leaves_table_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(counts(spark, a=1))
    with pytest.raises(PySparkException):
        table.upsert(counts(spark, a=1, b=0).withColumn("n", expr("7 DIV n")))
    assert_rows_equal(table.read(), [("a", 1)])


def test_accumulate_is_idempotent_per_batch_id(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id in (0, 0, 1, 1):
        table.accumulate(
            counts(spark, a=1),
            lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
            batch_id,
        )
    assert_rows_equal(table.read(), [("a", 2)])
