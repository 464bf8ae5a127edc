"""Logistic regression model for predicting high earners. Race and sex are deliberately excluded as features."""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numbers import integer_divide
from tallyworks.operators.learning import area_under_roc, fit_with_ridge
from tallyworks.plans.census.tables import HIGH_SALARY, LOW_SALARY, is_high_earner
from tallyworks.sources.tables import read_parquet, write_tables
from tallyworks.sources.versions import Versions

log = logging.getLogger(__name__)

CATEGORICAL_COLUMNS = (
    "workclass",
    "marital_status",
    "occupation",
    "relationship",
    "native_country",
)
BIN_WIDTHS = {"age": (5, 15), "education_num": (1, 4), "hours_per_week": (5, 20)}
AMOUNT_COLUMNS = ("capital_gain", "capital_loss")

# Feature hashing avoids collecting a vocabulary and needs no special handling for unseen values.
NUM_FEATURES = 1 << 12


def is_holdout() -> Column:
    """Return whether a row is in the holdout set used for evaluation (every fifth ``person_id``)."""
    return F.col("person_id") % 5 == 0


def _traits() -> Column:
    """Build an array of feature tokens such as ``occupation=Sales``.

    Numeric features are binned to allow non-linear effects. Wide bins can be learned from little
    data, while narrow bins add detail on larger datasets. A missing value gets its own token.
    """
    features = {name: F.col(name) for name in CATEGORICAL_COLUMNS}
    for name, widths in BIN_WIDTHS.items():
        features |= {
            f"{name}/{width}": integer_divide(F.col(name).cast("bigint"), width)
            for width in widths
        }
    features |= {name: F.floor(F.log10(name)) for name in AMOUNT_COLUMNS}
    return F.array(
        *[
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in features.items()
        ]
    )


def _filter_labelled(people: DataFrame) -> DataFrame:
    return people.filter(F.col("salary").isin(HIGH_SALARY, LOW_SALARY))


def fit(people: DataFrame) -> PipelineModel:
    """Fit the model on rows with a known salary class."""
    # Laplace smoothing: one row of null features per class keeps the odds finite on small or single-class data.
    smoothing_rows = people.sparkSession.sql(
        "VALUES (?), (?) AS blanks(salary)", [HIGH_SALARY, LOW_SALARY]
    )
    train_df = _filter_labelled(people).unionByName(
        smoothing_rows, allowMissingColumns=True
    )
    examples = train_df.select(
        _traits().alias("_traits"), is_high_earner().cast("double").alias("label")
    )
    hasher = HashingTF(
        inputCol="_traits", outputCol="features", numFeatures=NUM_FEATURES
    )
    return fit_with_ridge(
        examples, [hasher], LogisticRegression(family="binomial", maxIter=25)
    )


def score(model: PipelineModel, people: DataFrame) -> DataFrame:
    """Add ``high_probability``, each person's predicted probability of being a high earner."""
    scored = model.transform(people.withColumn("_traits", _traits()))
    return scored.select(
        *people.columns,
        vector_to_array(F.col("probability"))[1].alias("high_probability"),
    )


def quality(model: PipelineModel, people: DataFrame) -> DataFrame:
    """Compute ROC AUC for the model and for an education-only baseline."""
    scores = score(model, _filter_labelled(people)).select(
        is_high_earner().alias("high"),
        F.col("high_probability").alias("model"),
        F.col("education_num").cast("double").alias("education"),
    )
    return area_under_roc(
        scores.unpivot("high", None, "ranked_by", "value"),
        "value",
        "high",
        ["ranked_by"],
    )


def train(people: DataFrame, output_path: str) -> PipelineModel:
    """Fit on the training split and publish the ``model`` with its holdout ``quality`` metrics."""
    spark = people.sparkSession
    if not people.filter(F.col("person_id").isNull()).isEmpty():
        raise ValueError("everyone needs a person_id, which decides who is held out")
    model = fit(people.filter(~is_holdout()))
    with Versions(spark, output_path).publish() as folder:
        model.save(f"{folder}/model")
        write_tables({"quality": quality(model, people.filter(is_holdout()))}, folder)
    log.info(
        "held-out quality of the income model: %s",
        read_parquet(spark, folder, "quality").head(2),
    )
    return model


def load_model(spark: SparkSession, output_path: str) -> PipelineModel:
    """Load the latest model that ``train`` published to ``output_path``."""
    return PipelineModel.load(f"{Versions(spark, output_path).require()}/model")
