"""Loading, cleaning, reporting, array and text-corpus jobs for Apache Spark."""

__version__ = "0.2.0"
