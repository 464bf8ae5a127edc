"""Review queries over a folder containing the raw ``reviews`` table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.plans.reviews import rating_model, reports
from tallyworks.plans.reviews.tables import REVIEWS, clean
from tallyworks.sources.files import FILE_DATE
from tallyworks.sources.folders import create_scratch_folder

PREDICTION_START_DATE = date(2024, 12, 20)


def most_liked(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five cleaned reviews with the most thumbs up."""
    return reports.most_liked(
        clean(reports.prefilter_most_liked(REVIEWS.read(spark, folder)))
    )


def short_content(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned reviews shorter than five UTF-16 code units."""
    return reports.short_reviews(clean(REVIEWS.read(spark, folder)))


def thumbs_by_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean thumbs-up count per timestamp string."""
    return reports.thumbs_by_timestamp(
        reports.select_cleaned_timestamps(REVIEWS.read(spark, folder))
    )


def rating_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean score and thumbs-up count per review date."""
    return reports.rating_by_day(REVIEWS.read(spark, folder))


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the effects of cleaning on each daily file."""
    return reports.cleaning_audit(REVIEWS.read(spark, folder))


def predicted_scores(
    spark: SparkSession, folder: str, split_date: date = PREDICTION_START_DATE
) -> DataFrame:
    """Train the rating model on files dated before ``split_date`` and predict scores for the remaining reviews."""
    reviews = REVIEWS.read(spark, folder)
    train_df = reviews.filter(F.col(FILE_DATE) < split_date)
    test_df = reviews.filter(F.col(FILE_DATE) >= split_date)
    model = rating_model.train(train_df, test_df, create_scratch_folder(spark))
    return rating_model.predict(model, test_df.select("review_id", "content", "score"))
