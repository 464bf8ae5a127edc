"""Top-k selection, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.joins import skew_join
from tallyworks.operators.ordering import SortOrder
from tallyworks.sources.folders import materialize


def top_k(
    df: DataFrame, order: SortOrder, k: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the first k rows of each group, with their rank in ``place``. The order should have no ties.

    Spark keeps only k rows per group in each task before the shuffle, for k up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    if not keys:
        # Only the top k rows are moved to a single partition for numbering.
        top_rows = df.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
        return top_rows.select(
            (F.monotonically_increasing_id() + 1).cast("int").alias("place"), "*"
        )
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.select(rank.alias("place"), "*").filter(F.col("place") <= k)


def top_k_with_ties(
    df: DataFrame, score: str, k: int, keys: Sequence[str] = (), dense: bool = False
) -> DataFrame:
    """Return the k highest-scoring rows of each group plus any ties, with their rank in ``place``.

    With ``dense``, ranks count distinct scores rather than rows. Null scores rank last. Only the distinct
    scores are ranked, since any number of rows can be tied.
    """
    materialized = materialize(df)
    score_ranks = top_k(
        materialized.groupBy(*keys, score).agg(F.count("*").alias("_tied")),
        [F.desc(score)],
        k,
        keys,
    )
    if not dense:
        preceding_count = F.sum("_tied").over(
            Window.partitionBy(*keys).orderBy("place")
        ) - F.col("_tied")
        score_ranks = score_ranks.withColumn("place", preceding_count + 1).filter(
            F.col("place") <= k
        )
    score_ranks = score_ranks.select(*keys, score, F.col("place").cast("int"))
    return skew_join(materialized, score_ranks, [*keys, score], null_safe=True).select(
        "place", *df.columns
    )
