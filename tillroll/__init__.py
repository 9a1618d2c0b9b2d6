"""Retail sales analytics on Apache Spark: loading, cleaning, reports, basket mining and graphs."""

__version__ = "0.1.0"
