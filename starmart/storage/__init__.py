"""Storage layer for Parquet directories and catalog tables on any Hadoop file system."""
