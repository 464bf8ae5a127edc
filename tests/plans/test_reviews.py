import json
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyworks.plans.reviews import jobs, queries, rating_model, sql
from tallyworks.plans.reviews.tables import REVIEWS
from tallyworks.session import settings
from tallyworks.sources.versions import Versions
from tests.support import (
    LINE_BREAKS,
    assert_rows,
    make_df,
    get_executed_plan,
    collect_rows,
    write_csv,
    write_file,
)

HEADER = (
    "review_id,user_name,content,score,thumbsUpCount,app_version,at,reply_content\n"
)

# Synthetic reviews for testing.
FIRST_DAY_CSV = (
    HEADER
    + 'b,Bo,"Good 👍, ""really""\nyes",5,2,1.0,2024-12-01 10:00:00,\n,,,,,,,\na,NA,,NA,,,,\n'
)
SECOND_DAY_CSV = HEADER + "c,Cy,Плохо :(,1,0,1.0,2024-11-30 09:00:00,Sorry :(\n" * 2
EXPECTED_CLEANED_ROWS = [
    ("a", "-", "", None, None, "-", "-", "-", date(2024, 12, 1)),
    *[
        (
            "c",
            "Cy",
            "Плохо ",
            1,
            0,
            "1.0",
            "2024-11-30 09:00:00",
            "Sorry :(",
            date(2024, 12, 2),
        )
    ]
    * 2,
    (
        "b",
        "Bo",
        "Good , really\nyes",
        5,
        2,
        "1.0",
        "2024-12-01 10:00:00",
        "-",
        date(2024, 12, 1),
    ),
]


def test_load_cleans_documents_and_sorts_by_timestamp(spark, tmp_path, as_if_large):
    write_file(tmp_path / "csv" / "2024-12-01.csv", FIRST_DAY_CSV)
    write_file(tmp_path / "csv" / "2024-12-02.csv", SECOND_DAY_CSV)
    jobs.load(spark, str(tmp_path / "csv"), str(tmp_path / "collection"))
    assert_rows(
        jobs.read_collection(spark, str(tmp_path / "collection")), EXPECTED_CLEANED_ROWS
    )
    lines = [
        line
        for file in sorted((tmp_path / "collection").rglob("*.json"))
        for line in file.read_bytes().splitlines()
    ]
    assert [json.loads(line)["review_id"] for line in lines] == ["a", "c", "c", "b"]


def test_incremental_load_processes_each_file_once(spark, tmp_path):
    input_dir = tmp_path / "csv"
    collection = str(tmp_path / "collection")
    input_dir.mkdir()
    jobs.load_new_files(spark, str(input_dir), collection)
    for name, content in (
        ("2024-12-02.csv", SECOND_DAY_CSV),
        ("2024-12-01.csv", FIRST_DAY_CSV),
    ):
        write_file(input_dir / name, content)
        jobs.load_new_files(spark, str(input_dir), collection)
    jobs.load_new_files(spark, str(input_dir), collection)
    assert_rows(jobs.read_collection(spark, collection), EXPECTED_CLEANED_ROWS)

    jobs.run_reports(spark, collection, str(tmp_path / "reports"))
    assert_rows(
        Versions(spark, str(tmp_path / "reports")).read("short_reviews"),
        [(*EXPECTED_CLEANED_ROWS[0], 0)],
    )


def test_full_and_incremental_loads_share_a_collection(spark, tmp_path):
    collection = str(tmp_path / "collection")
    jobs.load(spark, write_file(tmp_path / "2024-12-01.csv", FIRST_DAY_CSV), collection)
    jobs.load_new_files(
        spark, write_file(tmp_path / "2024-12-02.csv", SECOND_DAY_CSV), collection
    )
    assert_rows(jobs.read_collection(spark, collection), EXPECTED_CLEANED_ROWS)


@pytest.mark.parametrize("load", [jobs.load, jobs.load_new_files])
def test_load_preserves_line_breaks_and_extra_columns(spark, tmp_path, load):
    rows = [[*HEADER.strip().split(","), "shop.name"]]
    rows += [["a", "b", text, 1, 2, "", "", "", text] for text in LINE_BREAKS]
    write_csv(tmp_path / "csv" / "2024-12-01.csv", rows, "\r\n")
    write_csv(tmp_path / "csv" / "2024-12-02 [late].csv", rows, "\n")
    load(spark, str(tmp_path / "csv"), str(tmp_path / "collection"))
    documents = jobs.read_collection(
        spark, str(tmp_path / "collection"), extra=["shop.name"]
    )
    assert_rows(
        documents.select("content", "`shop.name`"),
        [(text, text) for text in LINE_BREAKS] * 2,
    )


def test_load_all_columns_preserves_per_file_schema(spark, tmp_path):
    write_file(tmp_path / "csv" / "a.csv", 'at,body,stars\n3,"ok :)\r",007\nNA,,\n')
    write_file(tmp_path / "csv" / "b.csv", 'day,body,at\r\nMon,,\r\nn/a,"x\r\ny",2\r\n')
    jobs.load_all_columns(
        spark, str(tmp_path / "csv"), str(tmp_path / "collection"), "at", "body"
    )
    files = sorted((tmp_path / "collection").rglob("*.json"))
    assert [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ] == [
        {"at": "-", "body": "", "day": "Mon"},
        {"at": "2", "body": "x\r\ny", "day": "-"},
        {"at": "3", "body": "ok \r", "stars": "007"},
    ]
    write_file(tmp_path / "csv" / "c.csv", "at,text\n1,a\n")
    with pytest.raises(ValueError, match=r"c.csv lacks the columns \['body'\]"):
        jobs.load_all_columns(
            spark, str(tmp_path / "csv"), str(tmp_path / "collection"), "at", "body"
        )


def test_reports_use_predicate_pushdown_and_column_pruning(spark, sample_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        most_liked_plan = get_executed_plan(queries.most_liked(spark, sample_tables))
        by_timestamp_plan = get_executed_plan(
            queries.thumbs_by_timestamp(spark, sample_tables)
        )
    assert "GreaterThanOrEqual(thumbs_up_count" in most_liked_plan
    narrow_scan, wide_scan = re.findall(
        r"PushedFilters: (.*), ReadSchema: (.*)", by_timestamp_plan
    )
    assert narrow_scan[1] == "struct<thumbs_up_count:bigint,reviewed_at:string>"
    assert "Or(IsNull(reviewed_at),In(reviewed_at" in wide_scan[0]


def test_saved_rating_model_beats_mean_baseline_and_does_not_truncate_text(
    spark, tmp_path, sample_tables
):
    reviews = REVIEWS.read(spark, sample_tables)
    is_holdout = F.col("file_date") >= queries.PREDICTION_START_DATE
    rating_model.train(
        reviews.filter(~is_holdout), reviews.filter(is_holdout), str(tmp_path)
    )
    metrics = Versions(spark, str(tmp_path)).read("quality").first()
    assert metrics.rows > 500 and metrics.model_error < 0.85 * metrics.baseline_error

    one_star_text = " ".join(
        row[0]
        for row in collect_rows(
            reviews.filter(~is_holdout & (F.col("score") == 1))
            .select("content")
            .dropna()
        )
    )
    padding = "unheard " * 20_000
    texts_df = make_df(
        spark, "content STRING", zip([padding, padding + one_star_text, padding])
    )
    padding_score, extended_score, repeat_score = (
        row[1]
        for row in collect_rows(
            rating_model.predict(
                rating_model.load_model(spark, str(tmp_path)), texts_df
            )
        )
    )
    assert padding_score == repeat_score != extended_score
