"""Training and evaluation of linear models."""

from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.ordering import with_preceding_sum


def fit_with_ridge(
    train_df: DataFrame, feature_stages: Sequence[Transformer], estimator: Estimator
) -> PipelineModel:
    """Fit a regression of ``label`` on the ``features`` column produced by ``feature_stages``.

    The ridge penalty is a standard normal prior on each weight. It needs no tuning, as its effect shrinks with more data.
    """
    # Persist because the estimator reads its input twice, and computing features costs more than all its iterations.
    features_df = (
        PipelineModel(list(feature_stages))
        .transform(train_df)
        .select("features", "label")
        .persist()
    )
    try:
        ridge_params = {
            estimator.regParam: 1 / features_df.count(),
            estimator.standardization: False,
        }
        return PipelineModel(
            [*feature_stages, estimator.fit(features_df, ridge_params)]
        )
    finally:
        features_df.unpersist()


def area_under_roc(
    df: DataFrame, score_col: str, label_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the row count (``rows``) and exact ROC AUC (``auc``) for each group.

    AUC is the probability that a positive row scores higher than a negative one. Ties count as half,
    and null scores rank lowest. AUC is null unless both classes are present.
    """
    counts_by_score = df.groupBy(*keys, score_col).agg(
        F.count_if(F.col(label_col)).alias("_true"),
        F.count_if(~F.col(label_col)).alias("_false"),
    )
    ranked = with_preceding_sum(
        counts_by_score, keys, [score_col], F.col("_false"), "_outscored"
    )
    u_statistic = F.sum(F.col("_true") * (F.col("_outscored") + F.col("_false") / 2))
    return ranked.groupBy(*keys).agg(
        F.sum(F.col("_true") + F.col("_false")).alias("rows"),
        F.try_divide(
            u_statistic, F.sum("_true").cast("double") * F.sum("_false")
        ).alias("auc"),
    )
