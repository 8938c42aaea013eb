"""Farelane: a taxi-trip warehouse and fare models on Apache Spark."""

__version__ = "0.1.0"
