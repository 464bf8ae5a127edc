"""Text preprocessing for language model training: extraction, filtering, deduplication, scoring and tokenization.

Each operator takes a DataFrame and returns its rows with additional columns. An input column with the same name
as an output column is overwritten. All other columns pass through unchanged, regardless of their names.
"""
