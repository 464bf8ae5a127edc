from types import SimpleNamespace

import pytest

from tallyworks.sources.folders import (
    advance_state,
    exists,
    materialize,
    release,
    create_scratch_folder,
)
from tallyworks.sources.tables import write_tables
from tallyworks.sources.versions import Versions
from tests.support import assert_rows


def test_version_is_published_atomically(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versions.read("a")
    with versions.publish() as first_version:
        write_tables({"a": spark.range(1)}, first_version)
    with pytest.raises(
        Exception, match="stopped"
    ), versions.publish() as failed_version:
        write_tables(
            {
                "a": spark.range(2),
                "b": spark.range(1).selectExpr("int(raise_error('stopped')) AS x"),
            },
            failed_version,
        )
    assert versions.read("a").count() == 1 and versions.superseded() == []
    with versions.publish() as latest_version:
        write_tables({"a": spark.range(3)}, latest_version)
    assert versions.read("a").count() == 3 and versions.superseded() == [
        first_version,
        failed_version,
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = materialize(spark.range(3))
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert_rows(materialized_df, [(0,), (1,), (2,)])


def test_advance_state_and_release_delete_only_intermediate_tables(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    initial_df = materialize(spark.range(1))
    intermediates = []

    def update_state(state):
        intermediates.append(materialize(state.union(source_df)))
        return intermediates[0]

    result = advance_state(initial_df, update_state)
    release(source_df)
    files_exist = [
        exists(spark, df.inputFiles()[0])
        for df in (initial_df, intermediates[0], result, source_df)
    ]
    assert files_exist == [False, False, True, True]
    assert_rows(result, [(0,), (0,), (1,)])


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
