"""Reports and jobs for each domain, built from the operators.

In each domain, ``queries`` runs the reports on a directory of Parquet tables, and ``sql`` defines the
equivalent DuckDB queries, which the tests use as a reference.
"""
