"""Test that stopping, restarting or replaying a stream never duplicates or drops rows."""

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from tallyworks.sources.buckets import BucketedLog
from tallyworks.sources.versions import Versions
from tallyworks.streaming.changes import (
    append_available,
    append_new_files,
    read_table_stream,
)
from tallyworks.streaming.distinct import append_deduplicated, read_distinct
from tallyworks.streaming.layers import Layers
from tallyworks.streaming.totals import maintain_aggregate, maintain_tables
from tests.support import (
    assert_rows,
    delete_last_checkpoint_commit,
    make_df,
    get_executed_plan,
)

SCHEMA = "word STRING"


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(spark, inbox):
    return (
        lambda *words: make_df(spark, SCHEMA, zip(words))
        .coalesce(1)
        .write.mode("append")
        .parquet(str(inbox))
    )


@pytest.fixture
def stream(spark, inbox):
    return read_table_stream(spark, str(inbox), SCHEMA)


def test_appends_are_exactly_once_regardless_of_file_age(
    spark, tmp_path, inbox, deliver, stream
):
    def run_stream():
        append_available(stream, str(tmp_path / "table"), str(tmp_path / "progress"))
        return spark.read.parquet(str(tmp_path / "table"))

    deliver("a", "a")
    run_stream()
    delete_last_checkpoint_commit(tmp_path / "progress")
    existing_files = set(inbox.iterdir())
    deliver("a", None)
    for file in set(inbox.iterdir()) - existing_files:
        os.utime(file, (time.time() - 400 * 86_400,) * 2)
    run_stream()
    assert_rows(run_stream(), zip(["a", "a", "a", None]))


def test_batch_replay_is_idempotent(spark, tmp_path, deliver, stream):
    versions = Versions(spark, str(tmp_path / "totals"))

    def update_counts(batch):
        combined_df = versions.with_stored(batch.withColumn("n", F.lit(1)), "words")
        return {"words": combined_df.groupBy("word").agg(F.sum("n").alias("n"))}

    maintain_tables(stream, versions, update_counts)
    assert versions.read("words").isEmpty()
    deliver("a", "b")
    maintain_tables(stream, versions, update_counts)
    delete_last_checkpoint_commit(tmp_path / "totals" / "progress")
    deliver("a")
    maintain_tables(stream, versions, update_counts)
    assert_rows(versions.read("words"), [("a", 2), ("b", 1)])

    shutil.copytree(
        tmp_path / "totals",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("progress"),
    )
    with pytest.raises(Exception, match="behind its tables"):
        maintain_tables(stream, Versions(spark, str(tmp_path / "copy")), update_counts)


def test_restart_fails_if_checkpoint_is_lost_after_first_batch(
    spark, tmp_path, deliver, stream
):
    deliver("a")
    maintain_tables(
        stream,
        Versions(spark, str(tmp_path / "totals")),
        lambda batch: {"words": batch},
    )
    shutil.copytree(
        tmp_path / "totals",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("progress"),
    )
    deliver("b")
    with pytest.raises(Exception, match="behind its tables"):
        maintain_tables(
            stream,
            Versions(spark, str(tmp_path / "copy")),
            lambda batch: {"words": batch},
        )


def test_append_new_files_is_exactly_once_and_rejects_different_checkpoint(
    spark, tmp_path, inbox, deliver
):
    def run_stream(checkpoint_name):
        def write_batch(session, paths, folder):
            session.read.parquet(*paths).write.parquet(folder)

        append_new_files(
            spark,
            str(inbox),
            write_batch,
            str(tmp_path / "table"),
            str(tmp_path / checkpoint_name),
        )
        return spark.read.parquet(str(tmp_path / "table"), recursiveFileLookup=True)

    deliver("a", "a")
    run_stream("progress")
    delete_last_checkpoint_commit(tmp_path / "progress")
    deliver("b")
    assert_rows(run_stream("progress"), zip("aab"))
    with pytest.raises(Exception, match="count twice"):
        run_stream("other progress")


def test_bucketed_lookup_does_not_shuffle_stored_rows(spark, tmp_path, as_if_large):
    log = BucketedLog(spark, str(tmp_path / "a log"), {"rows": ["word"]})
    for words in ("abc", "cd", ""):
        log.publish_tables({"rows": make_df(spark, SCHEMA, zip(words))})
    matched_df = log.matching("rows", make_df(spark, SCHEMA, zip("cdx")))
    assert get_executed_plan(matched_df).count(
        "Exchange"
    ) == 1 and "Bucketed: true" in get_executed_plan(matched_df)
    assert_rows(matched_df, zip("ccd"))


def test_aggregate_state_recovers_from_batch_failure_and_replay(
    spark, tmp_path, deliver, stream
):
    versions = Versions(spark, str(tmp_path / "totals"))
    counts = stream.groupBy("word").count()
    deliver("a")
    with pytest.raises(Exception, match="disk full"):
        maintain_aggregate(
            counts.filter("assert_true(count < 0, 'disk full') IS NULL"),
            versions,
            "words",
            2,
        )
    maintain_aggregate(counts, versions, "words", 2)
    delete_last_checkpoint_commit(tmp_path / "totals" / "progress")
    deliver("a", "b")
    maintain_aggregate(counts, versions, "words", 2)
    assert_rows(versions.read("words"), [("a", 2), ("b", 1)])
    assert (
        len(list((tmp_path / "totals" / "progress" / "state" / "0").glob("[0-9]*")))
        == 2
    )


def test_deduplicates_rows_within_and_across_batches(spark, tmp_path, deliver, stream):
    collection = str(tmp_path / "distinct")
    deliver("a", "a", None)
    append_deduplicated(stream, collection)
    delete_last_checkpoint_commit(tmp_path / "distinct" / "progress")
    deliver("a", None, "")
    append_deduplicated(stream, collection)
    assert_rows(read_distinct(spark, collection, stream.schema), zip(["a", None, ""]))


def test_ignores_unpublished_files_from_killed_attempt(
    spark, tmp_path, deliver, stream
):
    collection = str(tmp_path / "distinct")
    deliver("a")
    append_deduplicated(stream, collection)
    delete_last_checkpoint_commit(tmp_path / "distinct" / "progress")
    (marker,) = (tmp_path / "distinct").glob("*/_PUBLISHED")
    marker.unlink()
    assert read_distinct(spark, collection, stream.schema).isEmpty()
    append_deduplicated(stream, collection)
    assert_rows(read_distinct(spark, collection, stream.schema), [("a",)])


def test_layers_promote_backlog_and_rebuild_together(spark, tmp_path, deliver, stream):
    layer_args = (
        Versions(spark, str(tmp_path / "layers")),
        ("first", "second"),
        stream.schema,
    )
    layers = Layers.open(*layer_args)
    layers.promote("second")
    assert layers.read("first").isEmpty() and layers.read("second").isEmpty()
    for word in ("a", "a"):
        deliver(word)
        Layers.open(*layer_args).ingest(stream)
    Layers.open(*layer_args).promote("second")
    assert_rows(layers.read("second"), [("a",), ("a",)])

    with Layers.rebuild(*layer_args) as rebuilt_layers:
        assert rebuilt_layers.read("second").isEmpty()
        rebuilt_layers.ingest(stream)
        rebuilt_layers.promote("second")
    assert Layers.open(*layer_args) == rebuilt_layers
    assert_rows(Layers.open(*layer_args).read("second"), [("a",), ("a",)])
    with pytest.raises(ValueError, match="promoted"):
        rebuilt_layers.promote("first")
