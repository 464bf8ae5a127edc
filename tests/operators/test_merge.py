import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.operators.merge import KeyedTable, append_new_deliveries
from tallyworks.sources import versions
from tallyworks.sources.versions import AppendOnlyTable
from tests.support import assert_rows, make_df, get_executed_plan

NUM_STORED_ROWS = 20_000


def newest(rows):
    return rows.groupBy("id").agg(F.max("version").alias("version"))


@pytest.fixture
def table(spark, tmp_path):
    """Return a large table of version 1 rows with an update, a stale row and an insert merged in."""
    table = KeyedTable(spark, str(tmp_path), "id", newest)
    table.merge(spark.range(NUM_STORED_ROWS).withColumn("version", F.lit(1)))
    for batch in ([(5, 3), (6, 0)], [(5, 2), (-1, 2)]):
        table.merge(make_df(spark, "id BIGINT, version INT", batch))
    return table


def assert_merged(rows):
    assert rows.count() == NUM_STORED_ROWS + 1
    assert_rows(rows.filter("version <> 1"), [(5, 3), (-1, 2)])


def test_small_batches_do_not_rewrite_or_shuffle_table(table, as_if_large):
    base_segment, *delta_segments = table.log.segments()
    assert base_segment.number == 1 and [
        table.log.read("rows", [segment]).count() for segment in delta_segments
    ] == [2, 2]
    assert table.log.superseded() == []
    assert "Exchange" not in get_executed_plan(table.rows())
    assert_merged(table.rows())


def test_large_batch_triggers_compaction(spark, table):
    table.merge(spark.range(NUM_STORED_ROWS // 2).withColumn("version", F.lit(1)))
    assert (len(table.log.segments()), len(table.log.superseded())) == (1, 4)
    assert_merged(table.log.read("rows"))


def test_interrupted_compaction_does_not_duplicate_rows(table, monkeypatch):
    def raise_os_error(*_):
        raise OSError("stopped")

    monkeypatch.setattr(versions, "create_file", raise_os_error)
    with pytest.raises(OSError, match="stopped"):
        table.compact()
    assert_merged(table.rows())


def test_change_feed_spans_compaction(spark, table):
    table.compact()
    table.merge(make_df(spark, "id BIGINT, version INT", [(7, 9)]))
    changes = table.changes(2, table.version()).select(
        "id", "old.version", F.col("new.version").alias("new")
    )
    assert_rows(changes, [(5, 3, 3), (-1, None, 2), (7, 1, 9)])
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("tallyworks")
    ]


def test_appends_distinct_same_day_deliveries_and_skips_replays(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path))
    schema = "day INT, line STRING"
    first_batch = [(1, "a"), (1, "a"), (None, None)]
    second_batch = [(1, "b"), (2, "a")]
    for rows in (first_batch, second_batch, second_batch, first_batch + second_batch):
        append_new_deliveries(table, make_df(spark, schema, rows), "day")
    assert_rows(table.read(StructType.fromDDL(schema)), first_batch + second_batch)
