"""Reports over the raw, string-typed app catalogue records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.aggregates import share
from tallyworks.functions.text import row_digest
from tallyworks.operators.cleaning import uppercase_columns
from tallyworks.operators.percentiles import percentiles
from tallyworks.operators.profiling import profile_columns
from tallyworks.plans.apps.tables import (
    FIELD_TYPES,
    NUMERIC_FIELDS,
    is_unparseable,
    parse_listings,
)
from tallyworks.sources.files import FILE_DATE


def column_profile(raw_df: DataFrame) -> DataFrame:
    """Infer the type that fits all values of each column, with supporting counts."""
    return profile_columns(uppercase_columns(raw_df.select(*FIELD_TYPES)))


def unreadable_numbers(raw_df: DataFrame) -> DataFrame:
    """Return each unparseable value in a numeric column with its row count and first file date."""
    invalid_values = [
        F.when(is_unparseable(name), F.col(name)).alias(name.upper())
        for name in NUMERIC_FIELDS
    ]
    return (
        raw_df.select(FILE_DATE, *invalid_values)
        .unpivot(FILE_DATE, None, "column_name", "raw_text")
        .filter(F.col("raw_text").isNotNull())
        .groupBy("column_name", "raw_text")
        .agg(F.count("*").alias("row_count"), F.min(FILE_DATE).alias("first_file_date"))
    )


def new_rows_per_file(raw_df: DataFrame) -> DataFrame:
    """Count the total, distinct and previously unseen rows for each file date.

    Only row hashes are shuffled. They are pre-aggregated by day, so each window partition has one row per day.
    """
    daily_counts = raw_df.groupBy(
        row_digest(*FIELD_TYPES).alias("line"), FILE_DATE
    ).count()
    is_new = F.col(FILE_DATE) == F.min(FILE_DATE).over(Window.partitionBy("line"))
    return (
        daily_counts.withColumn("is_new", is_new)
        .groupBy(FILE_DATE)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_count"),
            F.count_if("is_new").alias("new_count"),
        )
    )


def genre_profile(raw_df: DataFrame) -> DataFrame:
    """Return listing and app counts, share of free listings, median paid price and mean rating per genre."""
    listings = parse_listings(raw_df).filter(F.col("primary_genre").isNotNull())
    price = F.col("price_usd")
    genre_stats = listings.groupBy("primary_genre").agg(
        F.count("*").alias("listings"),
        F.count_distinct("_id").alias("app_count"),
        share(price == 0).alias("free_share"),
        F.avg("total_average_rating").alias("mean_rating"),
    )
    medians = percentiles(
        listings.filter(price > 0),
        "price_usd",
        {"median_paid_price": 50},
        ["primary_genre"],
    )
    return genre_stats.join(medians, "primary_genre", "left").select(
        "primary_genre",
        "listings",
        "app_count",
        "free_share",
        "median_paid_price",
        "mean_rating",
    )


def price_history(raw_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history for each app, using its highest listed price per day.

    Listings are pre-aggregated by app and day, so window partition size is bounded by the number of days.
    """
    daily_prices = (
        parse_listings(raw_df)
        .groupBy("ios_app_id", F.col(FILE_DATE).alias("valid_from"))
        .agg(F.max("price_usd").alias("price_usd"))
        .filter(F.col("ios_app_id").isNotNull() & F.col("price_usd").isNotNull())
    )
    app_window = Window.partitionBy("ios_app_id").orderBy("valid_from")
    is_unchanged = F.lag("price_usd").over(app_window).eqNullSafe(F.col("price_usd"))
    changes = daily_prices.withColumn("unchanged", is_unchanged).filter("not unchanged")
    return changes.select(
        "ios_app_id",
        "valid_from",
        F.lead("valid_from").over(app_window).alias("valid_to"),
        "price_usd",
    )
