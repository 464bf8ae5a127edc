"""Raw and typed warehouse schemas for the app catalogue, with field parsers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import parse_double, parse_whole_decimal
from tallyworks.functions.text import null_if_missing
from tallyworks.sources.files import FILE_DATE
from tallyworks.sources.tables import Table

# Catalogue fields in source order, mapped to their warehouse types.
FIELD_TYPES = {
    "_id": "STRING",
    "ios_app_id": "DECIMAL(38,0)",
    "title": "STRING",
    "developer_name": "STRING",
    "developer_ios_id": "DOUBLE",
    "ios_store_url": "STRING",
    "seller_official_website": "STRING",
    "age_rating": "STRING",
    "total_average_rating": "DOUBLE",
    "total_number_of_ratings": "DOUBLE",
    "average_rating_for_version": "DOUBLE",
    "number_of_ratings_for_version": "DECIMAL(38,0)",
    "original_release_date": "STRING",
    "current_version_release_date": "STRING",
    "price_usd": "DOUBLE",
    "primary_genre": "STRING",
    "all_genres": "STRING",
    "languages": "STRING",
    "description": "STRING",
}
NUMERIC_FIELDS = tuple(name for name, dtype in FIELD_TYPES.items() if dtype != "STRING")

APPS = Table(
    "apps",
    ", ".join([*(f"{name} STRING" for name in FIELD_TYPES), f"{FILE_DATE} DATE"]),
)
WAREHOUSE_SCHEMA = ", ".join(
    f"{name.upper()} {dtype}" for name, dtype in FIELD_TYPES.items()
)

_PARSERS = {
    "STRING": null_if_missing,
    "DOUBLE": parse_double,
    "DECIMAL(38,0)": parse_whole_decimal,
}


def parse_field(name: str) -> Column:
    """Parse a string field to its warehouse type, returning null for missing or unparseable values."""
    return _PARSERS[FIELD_TYPES[name.lower()]](F.col(name))


def is_unparseable(name: str) -> Column:
    """Return whether a field's value is present but cannot be parsed as its warehouse type."""
    return null_if_missing(F.col(name)).isNotNull() & parse_field(name).isNull()


def parse_listings(raw_df: DataFrame) -> DataFrame:
    """Parse every catalogue field to its warehouse type."""
    return raw_df.withColumns(
        {
            name: parse_field(name)
            for name in raw_df.columns
            if name.lower() in FIELD_TYPES
        }
    )
