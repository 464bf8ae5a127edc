"""Queries that run each corpus operator on its full input table, replacing long outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.decontamination import find_contamination
from tallyworks.llm.frames import spread, text_of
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
from tallyworks.llm.tables import BENCHMARK, DOCUMENTS, PAGES
from tallyworks.llm.url_filter import UrlFilter, UrlRule
from tallyworks.sources.folders import create_scratch_folder
from tallyworks.sources.tables import read_parquet

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spread(DOCUMENTS.read(spark, folder))


def _count(array_column: str) -> Column:
    return F.size(array_column).cast("bigint")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a trigram model and a unigram baseline, both trained on 80% of the corpus."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = _read_documents(spark, folder).withColumn("held_out", fold.eqNullSafe(1))
    model = LanguageModel.train(
        docs.filter(~F.col("held_out")), create_scratch_folder(spark)
    )
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def redacted_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's redacted text, the positions of its secrets and its total candidate count."""
    scanned = SecretScanner.train(labelled_findings(spark)).scan(
        _read_documents(spark, folder), path="source"
    )
    return scanned.withColumn(
        "secrets", F.filter("findings", lambda finding: finding["is_secret"])
    ).select(
        "doc_id",
        _count("findings").alias("n_candidates"),
        _count("secrets").alias("n_secrets"),
        F.col("secrets.start").alias("secret_starts"),
        F.col("secrets.length").alias("secret_lengths"),
        F.col("redacted_text").alias("text"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the default quality rules. ``base_failed`` flags documents that are too short or too repetitive."""
    base_failed = (F.col("n_words") < 50) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    )
    return apply_rules(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 400-byte passages that occur more than once and summarize the result for each document."""
    n_bytes = F.octet_length(text_of("text")).cast("bigint")
    return remove_repeated_spans(_read_documents(spark, folder)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        _count("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark and summarize the matching items."""
    return find_contamination(
        _read_documents(spark, folder), read_parquet(spark, folder, BENCHMARK)
    ).select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using ``URL_RULES``, falling back to the model."""
    classified = UrlFilter.train(labelled_urls(spark)).judge(
        spread(PAGES.read(spark, folder)), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group at a similarity threshold of 0.85."""
    groups = find_near_duplicates(_read_documents(spark, folder), threshold=0.85)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document without the lines that are exact or near duplicates of an earlier line."""
    deduplicated = remove_repeated_lines(_read_documents(spark, folder))
    return deduplicated.select(
        "doc_id", "n_lines", "n_removed_lines", F.col("kept_text").alias("text")
    )


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's token IDs and of the text decoded from them."""
    return (
        PieceTokenizer.load(spark)
        .encode(_read_documents(spark, folder), decoded=True)
        .select(
            "doc_id",
            _count("token_ids").alias("n_tokens"),
            F.sha2(
                F.array_join(F.col("token_ids").cast("array<string>"), " "), 256
            ).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text from each page."""
    extracted = TextExtractor.train(labelled_pages(spark)).extract(
        spread(PAGES.read(spark, folder))
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )
