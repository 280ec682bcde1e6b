"""A point-of-sale data warehouse on PySpark: file ingestion, nightly refresh, maintenance and reports."""

__version__ = "0.1.0"
