"""App catalogue jobs for the raw, stage and master layers and the current apps table."""

import logging
from collections import Counter

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.functions.text import null_if_missing
from tallyworks.operators.cleaning import conform_to_schema
from tallyworks.operators.merge import KeyedTable, append_new_deliveries
from tallyworks.plans.apps.tables import (
    APPS,
    NUMERIC_FIELDS,
    WAREHOUSE_SCHEMA,
    parse_field,
    parse_listings,
)
from tallyworks.sources.files import FILE_DATE, read_csv_text
from tallyworks.sources.versions import AppendOnlyTable, Versions
from tallyworks.streaming.changes import append_available, read_table_stream
from tallyworks.streaming.layers import Layers

log = logging.getLogger(__name__)

LAYERS = ("raw", "stage", "master")

# The metrics tracked in the master table's change feed, and the schema of that feed.
METRIC_COLUMNS = ("total_number_of_ratings", "price_usd")
METRIC_CHANGES_SCHEMA = """run_no INT, ios_app_id DECIMAL(38,0), action STRING, is_update BOOLEAN,
    total_number_of_ratings DOUBLE, price_usd DOUBLE"""


def open_warehouse(spark: SparkSession, location: str) -> Layers:
    """Open the three layers at ``location``, creating empty ones if they do not exist."""
    return Layers.open(
        Versions(spark, location), LAYERS, StructType.fromDDL(WAREHOUSE_SCHEMA)
    )


def ingest_new_files(warehouse: Layers, csv_path: str) -> dict[str, int]:
    """Parse new CSV files and append them to the raw layer; return numeric parse failure counts per column."""
    observations = []

    def read_listings(spark: SparkSession, paths: list[str]) -> DataFrame:
        raw_listings = read_csv_text(
            spark, paths, warehouse.schema.names, rename=str.upper
        )
        numeric_cols = [
            name for name in raw_listings.columns if name.lower() in NUMERIC_FIELDS
        ]
        flagged = raw_listings.withColumns(
            {
                f"_has_{name}": null_if_missing(F.col(name)).isNotNull()
                for name in numeric_cols
            }
        )
        counters = [
            F.count_if(F.col(f"_has_{name}") & F.col(name).isNull()).alias(name)
            for name in numeric_cols
        ]
        observations.append(Observation())
        listings = conform_to_schema(
            parse_listings(flagged), warehouse.schema, keep_others=True
        )
        return listings.observe(observations[-1], *counters).select(
            warehouse.schema.names
        )

    warehouse.ingest_files(csv_path, read_listings)
    parse_failures = sum(
        (Counter(observation.get) for observation in observations), Counter()
    )
    log.info(
        "%d unreadable numbers became null: %s",
        parse_failures.total(),
        dict(parse_failures),
    )
    return dict(parse_failures)


def _load_to_master(warehouse: Layers, csv_path: str) -> dict[str, int]:
    parse_failures = ingest_new_files(warehouse, csv_path)
    warehouse.promote("stage")
    warehouse.promote("master")
    return parse_failures


def load(
    spark: SparkSession, csv_path: str, location: str, reset: bool = False
) -> dict[str, int]:
    """Load catalogue files through raw and stage into master; return numeric parse failure counts per column.

    Each layer loads incrementally, so the next run resumes an interrupted one. With ``reset``, the layers are
    rebuilt from all files and replace the existing ones once master is complete.
    """
    if not reset:
        return _load_to_master(open_warehouse(spark, location), csv_path)
    with Layers.rebuild(
        Versions(spark, location), LAYERS, StructType.fromDDL(WAREHOUSE_SCHEMA)
    ) as warehouse:
        return _load_to_master(warehouse, csv_path)


def append_listings(raw_listings: DataFrame, table_path: str) -> None:
    """Append unparsed listings to a table that consumers read incrementally."""
    conform_to_schema(raw_listings, APPS.schema).write.mode("append").parquet(
        table_path
    )


def consume_changes(
    spark: SparkSession, table_path: str, consumer_path: str, run_no: int
) -> DataFrame:
    """Write the listings appended since a consumer's last run to its directory; return all rows it has received.

    Each consumer has its own checkpoint. Rows from this run are tagged with ``run_no``.
    """
    changes = read_table_stream(spark, table_path, APPS.ddl)
    tagged = changes.select(
        F.lit(run_no).alias("run_no"), "_id", "ios_app_id", "title", FILE_DATE
    )
    append_available(tagged, f"{consumer_path}/received", f"{consumer_path}/progress")
    return spark.read.schema(tagged.schema).parquet(f"{consumer_path}/received")


def _get_latest_listings(listings: DataFrame) -> DataFrame:
    latest = F.max(
        F.struct("last_seen", "total_number_of_ratings", "price_usd", "title")
    )
    return (
        listings.groupBy("ios_app_id")
        .agg(latest.alias("kept"), F.min("first_seen").alias("first_seen"))
        .select(
            "ios_app_id",
            "kept.title",
            "kept.total_number_of_ratings",
            "kept.price_usd",
            "first_seen",
            "kept.last_seen",
        )
    )


def current_apps_table(spark: SparkSession, table_path: str) -> KeyedTable:
    """Return the master table, which holds each app's latest listing and its first and last seen dates."""
    return KeyedTable(spark, table_path, "ios_app_id", _get_latest_listings)


def quarantine_table(spark: SparkSession, table_path: str) -> AppendOnlyTable:
    """Return the table of rows rejected from the master table for a missing or unparseable app id."""
    return AppendOnlyTable(spark, f"{table_path}/quarantine")


def merge_listings(raw_listings: DataFrame, table_path: str) -> None:
    """Upsert daily listings into ``current_apps_table``. Rows without a parseable app id are quarantined."""
    spark = raw_listings.sparkSession
    has_id = parse_field("ios_app_id").isNotNull()
    file_date = F.col(FILE_DATE)
    append_new_deliveries(
        quarantine_table(spark, table_path), raw_listings.filter(~has_id), FILE_DATE
    )
    listings = parse_listings(raw_listings.filter(has_id)).withColumns(
        {"first_seen": file_date, "last_seen": file_date}
    )
    current_apps_table(spark, table_path).merge(listings)


def _get_metric_changes(changes: DataFrame, run_no: int) -> DataFrame:
    old, new = (
        F.struct(*[F.col(side)[name].alias(name) for name in METRIC_COLUMNS])
        for side in ("old", "new")
    )
    is_update = F.col("old").isNotNull()
    insert = new.withField("action", F.lit("INSERT"))
    delete = old.withField("action", F.lit("DELETE"))
    events = F.when(~is_update, F.array(insert)).when(
        old != new, F.array(delete, insert)
    )
    return changes.select(
        F.lit(run_no).alias("run_no"),
        "ios_app_id",
        is_update.alias("is_update"),
        F.inline(events),
    )


def consume_master_changes(
    spark: SparkSession, table_path: str, consumer_path: str, run_no: int
) -> DataFrame:
    """Write net ``current_apps_table`` changes since a consumer's last run to its directory; return all it has received.

    A new app produces an ``INSERT``. Changed metrics produce a ``DELETE`` of the last consumed values and an
    ``INSERT`` of the new ones. The consumer's offset is stored in its latest batch name, so both commit atomically.
    """
    master = current_apps_table(spark, table_path)
    sink = AppendOnlyTable(spark, consumer_path)
    schema = StructType.fromDDL(METRIC_CHANGES_SCHEMA)
    consumed_version = int(next(sink.published(), "0").rpartition("-")[2])
    latest_version = master.version()
    if latest_version < consumed_version:
        raise RuntimeError(
            f"{consumer_path} has read further than the master in {table_path} reaches"
        )
    if latest_version > consumed_version:
        sink.add(
            conform_to_schema(
                _get_metric_changes(
                    master.changes(consumed_version, latest_version), run_no
                ),
                schema,
            ),
            suffix=f"until-{latest_version}",
        )
    return sink.read(schema)
