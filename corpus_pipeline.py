"""Corpus pipeline: filter raw documents, deduplicate lines and documents, decontaminate and tokenize.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except
the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import stages
from tallyworks.llm.frames import spread, store
from tallyworks.llm.sentence_pieces import PieceTokenizer
from tallyworks.llm.tables import BENCHMARK, DOCUMENTS
from tallyworks.sources.folders import release
from tallyworks.sources.tables import read_parquet


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty documents."""
    return stages.drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first line in each near-duplicate group and drop documents with no remaining lines."""
    return stages.drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster (word 5-gram similarity threshold of 0.8)."""
    return stages.drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages from the benchmark table in ``sf_dir``."""
    return stages.drop_contaminated(docs, read_parquet(spark, sf_dir, BENCHMARK))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's EOS-terminated token IDs, token count and whether decoding is lossless."""
    return (
        PieceTokenizer.load(spark)
        .encode(docs, decoded=True)
        .select(
            "doc_id",
            "token_ids",
            F.size("token_ids").cast("bigint").alias("n_tokens"),
            (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
        )
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in shared storage."""
    docs = read_parquet(spark, sf_dir, DOCUMENTS.name)
    for _, stage in STAGES:
        stage_df = store(stage(spark, spread(docs), sf_dir))
        release(docs)
        docs = stage_df
    return docs
