import json
from pathlib import Path

from tallyworks import cli
from tallyworks.plans.census.tables import CENSUS
from tallyworks.plans.rentals import sql
from tallyworks.sources.tables import read_parquet
from tests.support import assert_matches_sql, collect_rows, write_csv


def run(capsys, *args) -> str:
    cli.main(list(map(str, args)))
    return capsys.readouterr().out.strip()


def test_runs_query_by_name(spark, capsys, tmp_path, sample_tables):
    run(
        capsys,
        "query",
        "rentals.films_per_category",
        "--tables",
        sample_tables,
        "--output",
        tmp_path / "out",
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), sample_tables, sql.FILMS_PER_CATEGORY
    )


def test_income_score_uses_model_saved_by_income_train(spark, capsys, tmp_path):
    people = [
        [age, *[""] * 13, salary] for age, salary in [(20, "<=50K"), (50, ">50K")] * 20
    ]
    csv_path = write_csv(tmp_path / "census.csv", [CENSUS.schema.names[1:], *people])
    common_args = "--csv", csv_path, "--model", tmp_path / "model"
    run(capsys, "income-train", *common_args)
    run(capsys, "income-score", *common_args, "--output", tmp_path / "scores")
    probabilities = dict(
        collect_rows(
            spark.read.parquet(str(tmp_path / "scores")).select(
                "age", "high_probability"
            )
        )
    )
    assert probabilities[20] < 0.2 and probabilities[50] > 0.8


def test_rating_score_uses_model_saved_by_rating_train(spark, capsys, tmp_path):
    header = "review_id user_name content score thumbsUpCount app_version at reply_content".split()
    # Synthetic reviews for testing.
    rows = [
        ["", "", text, score, "", "", "", ""]
        for text, score in [("awful", 1), ("superb", 5)] * 20
    ]
    collection_args = ("--collection", tmp_path / "collection")
    model_args = ("--model", tmp_path / "model")
    csv_path = write_csv(tmp_path / "export.csv", [header, *rows])
    run(
        capsys,
        "reviews-load",
        "--csv",
        csv_path,
        *collection_args,
        "--file-date",
        "2024-01-01"
    )
    run(
        capsys,
        "rating-train",
        *collection_args,
        *model_args,
        "--hold-out-from",
        "2024-01-02"
    )
    run(
        capsys,
        "rating-score",
        *collection_args,
        *model_args,
        "--output",
        tmp_path / "scores"
    )
    predictions = dict(
        collect_rows(
            spark.read.parquet(str(tmp_path / "scores")).select(
                "content", "predicted_score"
            )
        )
    )
    assert predictions["awful"] < 2 and predictions["superb"] > 4
