"""Tillhouse turns a shop's raw exports into clean, queryable tables with Apache Spark."""

__version__ = "0.1.0"
