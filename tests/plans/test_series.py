from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyworks.plans.series import jobs, sql
from tallyworks.plans.series.tables import SERIES_POINTS
from tallyworks.sources.tables import read_parquet, table_path
from tallyworks.sources.versions import Versions
from tests.support import assert_rows, make_df, get_executed_plan, write_file


def test_run_study_matches_numpy(spark, tmp_path, as_if_large):
    values = np.array(Random(7).choices(range(50, 170, 10), k=83), float)
    path = write_file(tmp_path / "numbers.csv", ", ".join(map(str, values)))
    version_dir = jobs.run_study(spark, path, str(tmp_path / "study"), benchmark=65)
    first_above = int(np.argmax(np.percentile(values, range(101)) > 65))
    percentiles = np.percentile(values, [3, 4, 5, 10, 25, 50])
    expected = (
        83,
        values.mean(),
        values.mean() - 65,
        values.std(),
        *percentiles,
        first_above,
        100 * np.mean(values > 65),
    )
    assert_rows(read_parquet(spark, version_dir, "report"), [expected])
    files = sorted(Path(table_path(version_dir, "sorted_values")).glob("*.parquet"))
    assert [
        value for file in files for value in pq.read_table(file)["val"].to_pylist()
    ] == sorted(values)


def test_run_study_reports_zero_count_for_empty_input(spark, tmp_path):
    version_dir = jobs.run_study(
        spark, write_file(tmp_path / "numbers.csv", "\n"), str(tmp_path / "study")
    )
    assert_rows(read_parquet(spark, version_dir, "report"), [(0, *[None] * 11)])


def test_run_study_fails_without_publishing_on_non_numeric_field(spark, tmp_path):
    with pytest.raises(Exception, match="is not a number"):
        jobs.run_study(
            spark, write_file(tmp_path / "numbers.csv", "1, x"), str(tmp_path / "study")
        )
    assert Versions(spark, str(tmp_path / "study")).current() is None


def test_compaction_keeps_only_boundary_state_for_complete_series(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "out")
    for start_pos in (1, 0):
        points = make_df(
            spark, SERIES_POINTS.ddl, [(1, pos, 0) for pos in range(start_pos, 50, 2)]
        )
        points.write.mode("append").parquet(input_dir)
        results = jobs.update_max_after_zero(spark, input_dir, output_dir)
    assert_rows(results, [(1, 50, 49, 0)])
    jobs.compact_after_zero(spark, output_dir)
    assert_rows(
        jobs.after_zero_state(spark, output_dir).read("links").select("pos"),
        [(0,), (50,)],
    )
    make_df(spark, SERIES_POINTS.ddl, [(1, 50, 7)]).write.mode("append").parquet(
        input_dir
    )
    assert_rows(
        jobs.update_max_after_zero(spark, input_dir, output_dir), [(1, 51, 50, 7)]
    )


def test_small_batch_writes_only_affected_rows(spark, tmp_path, as_if_large):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "out")
    for points in ([(series_id, 0, 0) for series_id in range(5000)], [(3, 1, 8)]):
        make_df(spark, SERIES_POINTS.ddl, points).write.mode("append").parquet(
            input_dir
        )
        results = jobs.update_max_after_zero(spark, input_dir, output_dir)
    state = jobs.after_zero_state(spark, output_dir)
    assert [
        state.read(table, state.segments()[1:]).count()
        for table in ("results", "links")
    ] == [1, 2]
    assert "Exchange" not in get_executed_plan(results)
    assert_rows(results.filter("n > 1"), [(3, 2, 1, 8)])
