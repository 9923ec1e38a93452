"""Sales database pipeline: incremental extracts, a sales star schema and four reports."""
