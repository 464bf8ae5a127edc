from itertools import pairwise

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyworks.plans.census import income_model, jobs
from tallyworks.plans.census.tables import CENSUS
from tallyworks.session import settings
from tallyworks.sources.tables import read_parquet
from tallyworks.sources.versions import Versions
from tests.support import assert_rows, collect_rows, write_csv


@pytest.fixture
def census_csv(tmp_path, sample_tables):
    people = pd.read_parquet(CENSUS.path(sample_tables), dtype_backend="pyarrow").drop(
        columns="person_id"
    )
    people.rename(columns=lambda name: name.replace("_", "-")).to_csv(
        tmp_path / "census.csv", index=False
    )
    return str(tmp_path / "census.csv")


def test_run_study_matches_pandas(spark, tmp_path, census_csv):
    output_path = jobs.run_study(
        spark, census_csv, str(tmp_path / "study"), multiline=False
    )
    people = pd.read_csv(census_csv).rename(columns=lambda name: name.replace("-", "_"))
    by_sex = people.groupby("sex")
    age_stats = people.groupby("salary").age.agg(["mean", "std"])
    max_hours_workers = people.query("hours_per_week == hours_per_week.max()")
    assert collect_rows(read_parquet(spark, output_path, "headline_figures")) == [
        pytest.approx(
            (
                *by_sex.size()[["Male", "Female"]],
                by_sex.age.mean()["Male"],
                people.native_country.value_counts(normalize=True)["United-States"],
                *age_stats.loc[">50K"],
                *age_stats.loc["<=50K"],
                people.query("salary == '>50K' and education_num < 11").empty,
                people.groupby("race").age.max()["Asian-Pac-Islander"],
                people.hours_per_week.max(),
                len(max_hours_workers),
                100 * max_hours_workers.salary.eq(">50K").mean(),
            )
        )
    ]
    occupation_counts = read_parquet(spark, output_path, "occupation_sizes").select(
        "occupation", "people"
    )
    assert_rows(occupation_counts, people.occupation.value_counts().items())


def test_load_accepts_custom_age_bins(spark, tmp_path, census_csv):
    people = jobs.load(
        spark, census_csv, str(tmp_path / "out"), edges=[17, 64], labels=["working age"]
    )
    assert people.count() == len(pd.read_csv(census_csv))
    assert collect_rows(
        people.where("age_group IS NOT NULL").agg(F.min("age"), F.max("age"))
    ) == [(18, 64)]


@pytest.mark.parametrize(
    ("cuts", "multiline"), [([0, 1, 1, 180, 300], True), ([0, 200, 300], False)]
)
def test_row_numbers_preserve_source_order_across_files_and_splits(
    spark, tmp_path, as_if_large, cuts, multiline
):
    header = [name.replace("_", "-") for name in CENSUS.schema.names[1:]]
    workclass = "two\r\nlines" if multiline else " ? "
    responses = [
        (None, None) if index % 7 == 0 else (index // 2, workclass)
        for index in range(300)
    ]
    for file_index, (start, end) in reversed(list(enumerate(pairwise(cuts)))):
        records = [[*response, *["NA"] * 13] for response in responses[start:end]]
        write_csv(
            tmp_path / "csv" / f"{file_index}.csv",
            [header, *records],
            "\r\n" if file_index % 2 else "\n",
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        people = jobs.load_with_row_numbers(
            spark, str(tmp_path / "csv"), str(tmp_path / "out"), multiline
        )
    assert_rows(
        people.select("row_no", "age", "workclass"),
        [(index, *response) for index, response in enumerate(responses)],
    )


def test_load_assigns_person_ids_and_training_rejects_null_ids(
    spark, tmp_path, census_csv
):
    people = jobs.load(spark, census_csv, str(tmp_path / "out"))
    assert_rows(people.select("person_id"), zip(range(len(pd.read_csv(census_csv)))))
    with pytest.raises(ValueError, match="needs a person_id"):
        income_model.train(
            people.withColumn("person_id", F.nullif("person_id", F.lit(3))),
            str(tmp_path / "model"),
        )


def test_saved_model_beats_baseline_and_ignores_holdout_labels_and_protected_attributes(
    spark, tmp_path, sample_tables
):
    people = CENSUS.read(spark, sample_tables)
    is_holdout = income_model.is_holdout()
    income_model.train(people, str(tmp_path / "true"))
    auc = {
        name: area
        for name, _, area in collect_rows(
            Versions(spark, str(tmp_path / "true")).read("quality")
        )
    }
    assert auc["model"] > auc["education"] + 0.05

    masked_df = people.withColumns(
        {
            "salary": F.when(is_holdout, ">50K").otherwise(F.col("salary")),
            "race": F.lit("?"),
            "sex": F.lit("?"),
        }
    )
    saved_model = income_model.load_model(spark, str(tmp_path / "true"))
    masked_model = income_model.train(masked_df, str(tmp_path / "blind"))
    columns = "person_id", "high_probability"
    expected = dict(
        collect_rows(income_model.score(saved_model, people).select(*columns))
    )
    assert dict(
        collect_rows(income_model.score(masked_model, masked_df).select(*columns))
    ) == pytest.approx(expected, abs=1e-6)
