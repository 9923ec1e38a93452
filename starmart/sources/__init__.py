"""Readers for the shop's paginated REST API, the sales database and folders of Parquet tables."""
