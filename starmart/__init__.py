"""Retail ELT and analytics on Spark: data lake ingestion, star schemas and data marts."""

__version__ = "0.1.0"
