"""Retail data jobs on Spark: a sales warehouse, numeric profiling, ERP imports and test data."""

__version__ = "0.1.0"
