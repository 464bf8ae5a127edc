"""Measurement series: encodings, comparisons and distribution analysis."""
