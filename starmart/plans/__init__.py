"""ELT jobs: extract to the lake, load the warehouse, build models, and run reports and checks."""
