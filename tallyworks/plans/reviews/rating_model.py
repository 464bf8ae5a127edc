"""Predict a review's star rating from its text using ridge regression on word and symbol tokens."""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.learning import fit_with_ridge
from tallyworks.sources.tables import read_parquet, write_tables
from tallyworks.sources.versions import Versions

log = logging.getLogger(__name__)

FEWEST_STARS, MOST_STARS = 1, 5

# Matches a word in any script, or a single symbol such as an emoji.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[\p{S}!?]"

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_FEATURES = 1 << 16


def _filter_valid_scores(reviews: DataFrame) -> DataFrame:
    return reviews.filter(F.col("score").between(FEWEST_STARS, MOST_STARS))


def _tokens() -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce("content", F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )


def fit(reviews: DataFrame) -> PipelineModel:
    """Fit the model on reviews with a valid score."""
    # Add one empty review with the midpoint score as a fallback for an empty training set.
    fallback_df = reviews.sparkSession.sql(
        "SELECT ? AS score", [(FEWEST_STARS + MOST_STARS) / 2]
    )
    train_df = _filter_valid_scores(reviews).unionByName(
        fallback_df, allowMissingColumns=True
    )
    feature_stages = [
        HashingTF(
            inputCol="_tokens",
            outputCol="_present",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        Normalizer(inputCol="_present", outputCol="features"),
    ]
    examples = train_df.select(
        _tokens().alias("_tokens"), F.col("score").alias("label")
    )
    return fit_with_ridge(examples, feature_stages, LinearRegression(maxIter=20))


def predict(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add a ``predicted_score`` column based only on each review's content."""
    clamped_score = F.least(
        F.greatest("prediction", F.lit(FEWEST_STARS)), F.lit(MOST_STARS)
    )
    scored = model.transform(reviews.withColumn("_tokens", _tokens()))
    return scored.select(*reviews.columns, clamped_score.alias("predicted_score"))


def quality(model: PipelineModel, train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Compute the test-set mean absolute error of the model and of a baseline that predicts the training mean."""
    train_mean = _filter_valid_scores(train_df).agg(F.avg("score")).scalar()
    return (
        predict(model, _filter_valid_scores(test_df))
        .withColumn("mean", train_mean)
        .agg(
            F.count("*").alias("rows"),
            F.avg(F.abs(F.col("score") - F.col("predicted_score"))).alias(
                "model_error"
            ),
            F.avg(F.abs(F.col("score") - F.col("mean"))).alias("baseline_error"),
        )
    )


def train(train_df: DataFrame, test_df: DataFrame, output: str) -> PipelineModel:
    """Fit on the training set and publish the ``model`` with its test-set ``quality`` metrics."""
    spark = train_df.sparkSession
    model = fit(train_df)
    with Versions(spark, output).publish() as folder:
        model.save(f"{folder}/model")
        write_tables({"quality": quality(model, train_df, test_df)}, folder)
    log.info(
        "held-out quality of the rating model: %s",
        read_parquet(spark, folder, "quality").first(),
    )
    return model


def load_model(spark: SparkSession, output: str) -> PipelineModel:
    """Load the latest model that ``train`` published to the output folder."""
    return PipelineModel.load(f"{Versions(spark, output).require()}/model")
