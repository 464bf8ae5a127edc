"""Reports on reviews."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyworks.functions.dates import parse_date_time
from tallyworks.functions.text import NULL_MARKERS, strip_symbols, utf16_length
from tallyworks.operators.cleaning import nullify_missing, string_columns
from tallyworks.operators.ranking import top_k
from tallyworks.plans.reviews.tables import clean
from tallyworks.sources.files import FILE_DATE


def prefilter_most_liked(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Filter to the top k reviews by thumbs-up count, including ties, so that only those need cleaning.

    The threshold is computed from ``thumbs_up_count`` alone and pushed down to the scan. This is safe because
    cleaning never drops a row with a non-null count.
    """
    thumbs = F.col("thumbs_up_count")
    top_counts = reviews.select(thumbs).dropna().orderBy(thumbs.desc()).head(k)
    return (
        reviews.filter(thumbs >= top_counts[-1][0])
        if top_counts and len(top_counts) == k
        else reviews
    )


def select_cleaned_timestamps(reviews: DataFrame) -> DataFrame:
    """Select cleaned ``reviewed_at`` and ``thumbs_up_count``. Only rows missing a timestamp are read in full."""
    timestamp = F.col("reviewed_at")
    columns = ["reviewed_at", "thumbs_up_count"]
    is_missing = timestamp.isNull() | timestamp.isin(*NULL_MARKERS)
    return (
        reviews.filter(~is_missing)
        .select(columns)
        .union(clean(reviews.filter(is_missing)).select(columns))
    )


def most_liked(cleaned: DataFrame, k: int = 5) -> DataFrame:
    """Return the k reviews with the most thumbs up."""
    detail_cols = ["review_id", "reviewed_at", "content"]
    return top_k(
        cleaned.select(*detail_cols, "thumbs_up_count"),
        [F.desc("thumbs_up_count"), *detail_cols],
        k,
    )


def short_reviews(cleaned: DataFrame, threshold: int = 5) -> DataFrame:
    """Return the reviews whose content is shorter than ``threshold`` UTF-16 code units."""
    return cleaned.withColumn("content_length", utf16_length(F.col("content"))).filter(
        F.col("content_length") < threshold
    )


def thumbs_by_timestamp(cleaned: DataFrame) -> DataFrame:
    """Compute the review count and mean thumbs-up count per timestamp string."""
    return cleaned.groupBy("reviewed_at").agg(
        F.count("*").alias("review_count"),
        F.avg("thumbs_up_count").alias("mean_thumbs"),
    )


def _group_by_day(reviews: DataFrame) -> GroupedData:
    """Group reviews by timestamp truncated to the day, dropping rows whose timestamp cannot be parsed."""
    day = parse_date_time(F.col("reviewed_at")).cast("date").cast("timestamp_ntz")
    return (
        reviews.withColumn("review_day", day)
        .filter(F.col("review_day").isNotNull())
        .groupBy("review_day")
    )


def rating_by_day(reviews: DataFrame) -> DataFrame:
    """Compute the mean score and thumbs-up count per review date."""
    return _group_by_day(reviews).agg(
        F.count("*").alias("review_count"),
        F.avg("score").alias("mean_score"),
        F.avg("thumbs_up_count").alias("mean_thumbs"),
    )


def rating_and_lateness_by_day(reviews: DataFrame) -> DataFrame:
    """Compute the mean score and the number of late-arriving reviews per review date."""
    is_late = F.col(FILE_DATE) > F.col("review_day").cast("date")
    return _group_by_day(reviews).agg(
        F.count("*").alias("review_count"),
        F.count_if(is_late).alias("late_count"),
        F.avg("score").alias("mean_score"),
    )


def cleaning_audit(reviews: DataFrame) -> DataFrame:
    """Count the rows dropped, fields filled and characters stripped by cleaning, per daily file."""

    def count_nulls(columns: list[str]) -> Column:
        return sum(F.col(name).isNull().cast("int") for name in columns)

    data_cols = [name for name in reviews.columns if name != FILE_DATE]
    row_metrics = nullify_missing(reviews).select(
        FILE_DATE,
        (count_nulls(data_cols) == len(data_cols)).alias("dropped"),
        count_nulls(string_columns(reviews)).alias("gaps"),
        F.length("content").alias("before"),
        F.length(strip_symbols(F.col("content"))).alias("after"),
    )
    return row_metrics.groupBy(FILE_DATE).agg(
        F.count("*").alias("rows_read"),
        F.count_if("dropped").alias("rows_dropped"),
        F.sum(F.when(F.col("dropped"), 0).otherwise(F.col("gaps"))).alias(
            "fields_filled"
        ),
        F.count_if(F.col("after") < F.col("before")).alias("contents_changed"),
        F.count_if(F.col("after") == 0).alias("contents_emptied"),
        F.coalesce(F.sum(F.col("before") - F.col("after")), F.lit(0)).alias(
            "chars_removed"
        ),
    )
