"""Corpus table definitions."""

from tallyworks.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)
PAGES = Table("pages", "page_id BIGINT, url STRING, html STRING")

# Read with the source schema, since item ids are numeric in some benchmarks and strings in others.
BENCHMARK = "benchmark"
