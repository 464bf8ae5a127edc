"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import configparser
import importlib
import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks import plans
from tallyworks.plans.apps import jobs as apps
from tallyworks.plans.census import income_model
from tallyworks.plans.census import jobs as census
from tallyworks.plans.census.tables import read_census_csv
from tallyworks.plans.dormitory import jobs as dormitory
from tallyworks.plans.dormitory.tables import read_json_input
from tallyworks.plans.rentals import jobs as rentals
from tallyworks.plans.rentals.normalized import NORMALIZED_TABLES
from tallyworks.plans.reviews import jobs as reviews
from tallyworks.plans.reviews import rating_model
from tallyworks.plans.series import jobs as series
from tallyworks.session import build_session
from tallyworks.sources.database import Database


def read_database_config(path: str) -> Database:
    """Read the ``[database]`` section of an INI file: ``url``, ``connections`` and any JDBC properties."""
    config = configparser.ConfigParser(interpolation=None)
    config.optionxform = str
    with open(path, encoding="utf-8") as config_file:
        config.read_file(config_file)
    settings = dict(config["database"])
    url = settings.pop("url")
    connections = int(settings.pop("connections", Database.connections))
    return Database(url, settings, connections)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each domain's ``queries`` module, keyed by ``domain.function``."""
    queries = {}
    for domain in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{domain.name}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[f"{domain.name}.{name}"] = function
    return queries


def _rooms_report(spark: SparkSession, args: Namespace) -> str:
    """Reload rooms and students from JSON and export a report."""
    return dormitory.run_report(
        spark,
        args.rooms,
        args.students,
        args.output,
        args.report,
        args.format,
        args.index,
        args.as_of,
    )


def _rooms_to_database(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the rooms and students database tables with the valid JSON records."""
    dormitory.load_database(
        *read_json_input(spark, args.rooms, args.students),
        read_database_config(args.connection),
    )


def _rental_extract(spark: SparkSession, args: Namespace) -> str:
    """Extract the rental tables from a database."""
    tables = {
        name: key or None
        for name, _, key in (spec.partition(":") for spec in args.table)
    }
    return rentals.extract(
        spark,
        read_database_config(args.connection),
        tables or NORMALIZED_TABLES,
        args.output,
    )


def _rental_reports(spark: SparkSession, args: Namespace) -> str:
    """Write the seven rental reports."""
    return rentals.run_reports(spark, args.source, args.output, args.normalized)


def _census_study(spark: SparkSession, args: Namespace) -> str:
    """Run the census income study and write all results."""
    return census.run_study(
        spark, args.csv, args.output, multiline=not args.single_line
    )


def _census_load(spark: SparkSession, args: Namespace) -> None:
    """Load census files that have no IDs, assigning row numbers in file order."""
    census.load_with_row_numbers(
        spark, args.csv, args.output, multiline=not args.single_line
    )


def _income_train(spark: SparkSession, args: Namespace) -> None:
    """Train the income model on census files and publish it with its holdout metrics."""
    income_model.train(read_census_csv(spark, args.csv), args.model)


def _income_score(spark: SparkSession, args: Namespace) -> None:
    """Predict the probability of high income for each census record with a published model."""
    model = income_model.load_model(spark, args.model)
    income_model.score(model, read_census_csv(spark, args.csv)).write.parquet(
        args.output
    )


def _distribution_study(spark: SparkSession, args: Namespace) -> str:
    """Sort a file of measurements and compare them with a benchmark."""
    return series.run_study(
        spark, args.numbers, args.output, args.benchmark, args.long_lines
    )


def _reviews_load(spark: SparkSession, args: Namespace) -> None:
    """Clean review files and append them to a document collection."""
    load = reviews.load_new_files if args.only_new else reviews.load
    load(spark, args.csv, args.collection, args.file_date)


def _reviews_load_columns(spark: SparkSession, args: Namespace) -> None:
    """Clean review files with arbitrary headers and append them to a collection, preserving all columns."""
    reviews.load_all_columns(
        spark, args.csv, args.collection, args.time_column, args.text_column
    )


def _rating_train(spark: SparkSession, args: Namespace) -> None:
    """Train the rating model on a collection split by file date and publish it with its holdout metrics."""
    reviews_df = reviews.read_collection(spark, args.collection)
    is_holdout = F.col("file_date") >= args.hold_out_from
    rating_model.train(
        reviews_df.filter(~is_holdout), reviews_df.filter(is_holdout), args.model
    )


def _rating_score(spark: SparkSession, args: Namespace) -> None:
    """Predict star ratings for a collection of reviews with a published model."""
    model = rating_model.load_model(spark, args.model)
    rating_model.predict(
        model, reviews.read_collection(spark, args.collection)
    ).write.parquet(args.output)


def _review_reports(spark: SparkSession, args: Namespace) -> str:
    """Write the standard reports for a collection of reviews."""
    return reviews.run_reports(spark, args.collection, args.output)


def _apps_load(spark: SparkSession, args: Namespace) -> None:
    """Load new catalogue files through the raw, stage and master layers."""
    apps.load(spark, args.csv, args.warehouse, args.reset)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a directory of Parquet tables."""
    result = discover_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *path_flags: str) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for flag in path_flags:
            command.add_argument(flag, required=True, metavar="PATH")
        return command

    command = add_command(
        "rooms-report", _rooms_report, "--rooms", "--students", "--output"
    )
    command.add_argument("--report", choices=dormitory.REPORTS, default="occupancy")
    command.add_argument("--format", choices=dormitory.FORMATS, default="json")
    command.add_argument(
        "--index", action="store_true", help="store students by room, birthday and sex"
    )
    command.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day to take ages on; today by default",
    )

    add_command(
        "rooms-to-database", _rooms_to_database, "--rooms", "--students", "--connection"
    )

    command = add_command("rental-extract", _rental_extract, "--connection", "--output")
    command.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="NAME[:KEY]",
        help="copy only these",
    )

    command = add_command("rental-reports", _rental_reports, "--source", "--output")
    command.add_argument(
        "--normalized", action="store_true", help="the source is a whole rental-extract"
    )

    for name, handler in (
        ("census-study", _census_study),
        ("census-load", _census_load),
    ):
        command = add_command(name, handler, "--csv", "--output")
        command.add_argument(
            "--single-line",
            action="store_true",
            help="no field has a line break, so files can split",
        )

    add_command("income-train", _income_train, "--csv", "--model")
    add_command("income-score", _income_score, "--csv", "--model", "--output")

    command = add_command(
        "distribution-study", _distribution_study, "--numbers", "--output"
    )
    command.add_argument("--benchmark", type=float, default=series.BENCHMARK)
    command.add_argument(
        "--long-lines",
        action="store_true",
        help="split the files at commas, not at line ends",
    )

    command = add_command("reviews-load", _reviews_load, "--csv", "--collection")
    command.add_argument(
        "--only-new",
        action="store_true",
        help="skip the files that earlier such runs loaded",
    )
    command.add_argument(
        "--file-date",
        type=date.fromisoformat,
        help="the day of files whose path has none",
    )

    command = add_command(
        "reviews-load-columns", _reviews_load_columns, "--csv", "--collection"
    )
    command.add_argument("--time-column", default="at", help="the column to order by")
    command.add_argument(
        "--text-column", default="content", help="the column to strip symbols from"
    )

    command = add_command("rating-train", _rating_train, "--collection", "--model")
    command.add_argument(
        "--hold-out-from",
        type=date.fromisoformat,
        required=True,
        help="the first day not to learn",
    )

    add_command("rating-score", _rating_score, "--collection", "--model", "--output")

    add_command("review-reports", _review_reports, "--collection", "--output")

    command = add_command("apps-load", _apps_load, "--csv", "--warehouse")
    command.add_argument(
        "--reset", action="store_true", help="rebuild the warehouse from all files"
    )

    command = add_command("query", _query, "--tables")
    command.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    command.add_argument(
        "--output",
        metavar="PATH",
        help="a new Parquet folder; without it, show the first rows",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if result is not None:
        print(result)
