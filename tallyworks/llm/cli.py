"""One subcommand per corpus operator. Each reads a Parquet table and writes a copy with the operator's columns."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm.decontamination import find_contamination
from tallyworks.llm.frames import spread
from tallyworks.llm.html_extraction import TextExtractor
from tallyworks.llm.language_model import LanguageModel
from tallyworks.llm.line_dedup import remove_repeated_lines
from tallyworks.llm.near_duplicates import find_near_duplicates
from tallyworks.llm.quality import apply_rules
from tallyworks.llm.repeated_spans import remove_repeated_spans
from tallyworks.llm.secret_scan import SecretScanner
from tallyworks.llm.sentence_pieces import PieceTokenizer
from tallyworks.llm.starters.findings import labelled_findings
from tallyworks.llm.starters.pages import labelled_pages
from tallyworks.llm.starters.urls import labelled_urls
from tallyworks.llm.url_filter import UrlFilter, UrlRule
from tallyworks.session import build_session


def _load_labels(
    rows: DataFrame, args: Namespace, load_defaults: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    return (
        rows.sparkSession.read.parquet(args.labels)
        if args.labels
        else load_defaults(rows.sparkSession)
    )


def _extract_text(pages: DataFrame, args: Namespace) -> DataFrame:
    """Extract the main text of web pages."""
    return TextExtractor.train(_load_labels(pages, args, labelled_pages)).extract(pages)


def _filter_urls(pages: DataFrame, args: Namespace) -> DataFrame:
    """Allow or block pages by their URL."""
    rule_specs = [
        (action, *rule.partition("/"))
        for action in ("allow", "block")
        for rule in getattr(args, action)
    ]
    rules = [UrlRule(action, host, f"/{path}") for action, host, _, path in rule_specs]
    return UrlFilter.train(_load_labels(pages, args, labelled_urls)).judge(pages, rules)


def _check_quality(docs: DataFrame, _: Namespace) -> DataFrame:
    """Apply the default quality rules."""
    return apply_rules(docs)


def _scan_secrets(docs: DataFrame, args: Namespace) -> DataFrame:
    """Find and mask credentials."""
    return SecretScanner.train(_load_labels(docs, args, labelled_findings)).scan(
        docs, path=args.path_column
    )


def _dedup_lines(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove near-duplicate lines, keeping the first occurrence."""
    return remove_repeated_lines(docs, args.threshold)


def _dedup_documents(docs: DataFrame, args: Namespace) -> DataFrame:
    """Cluster near-duplicate documents."""
    return find_near_duplicates(docs, args.threshold)


def _dedup_passages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove duplicate passages."""
    return remove_repeated_spans(docs, args.length)


def _decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Detect benchmark contamination in documents."""
    return find_contamination(
        docs, docs.sparkSession.read.parquet(args.benchmark), args.window
    )


def _score_perplexity(docs: DataFrame, args: Namespace) -> DataFrame:
    """Compute document perplexity with a saved n-gram model."""
    if args.train_on:
        return LanguageModel.train(
            docs.sparkSession.read.parquet(args.train_on), args.model, args.order
        ).score(docs)
    return LanguageModel.load(docs.sparkSession, args.model).score(docs)


def _encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Encode text as token IDs."""
    return PieceTokenizer.load(docs.sparkSession, args.model).encode(docs)


def _decode(rows: DataFrame, args: Namespace) -> DataFrame:
    """Decode token IDs to text."""
    return PieceTokenizer.load(rows.sparkSession, args.model).decode(rows)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyworks.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, label_cols: str = ""
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument("--input", required=True, metavar="PATH")
        command.add_argument(
            "--output", required=True, metavar="PATH", help="a new folder"
        )
        if label_cols:
            command.add_argument(
                "--labels",
                metavar="PATH",
                help=f"a table of {label_cols}; else made-up examples",
            )
        return command

    add_command("extract-text", _extract_text, "html and text")
    command = add_command("filter-urls", _filter_urls, "url and blocked")
    for flag in ("--allow", "--block"):
        command.add_argument(flag, action="append", default=[], metavar="HOST/PATH")
    add_command("judge-quality", _check_quality)
    command = add_command(
        "scan-secrets", _scan_secrets, "candidate, before, after, path and is_secret"
    )
    command.add_argument(
        "--path-column", help="the column that names each document's file"
    )
    for name, func in (
        ("dedup-lines", _dedup_lines),
        ("dedup-documents", _dedup_documents),
    ):
        add_command(name, func).add_argument(
            "--threshold", type=float, default=0.8, help="the least Jaccard similarity"
        )
    add_command("dedup-passages", _dedup_passages).add_argument(
        "--length", type=int, default=400, help="in bytes"
    )
    command = add_command("decontaminate", _decontaminate)
    command.add_argument(
        "--benchmark", required=True, metavar="PATH", help="a table of item_id and text"
    )
    command.add_argument("--window", type=int, default=10, help="in words")
    command = add_command("score", _score_perplexity)
    command.add_argument(
        "--model",
        required=True,
        metavar="PATH",
        help="a folder that all executors share",
    )
    command.add_argument(
        "--train-on",
        metavar="PATH",
        help="documents to train a new version of the model on",
    )
    command.add_argument("--order", type=int, default=3)
    for name, func in (("encode", _encode), ("decode", _decode)):
        add_command(name, func).add_argument(
            "--model", metavar="FILE", help="a SentencePiece model of the BPE type"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.run(spread(spark.read.parquet(args.input)), args).write.parquet(args.output)
