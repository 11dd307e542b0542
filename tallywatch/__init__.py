"""Transaction monitoring on Apache Spark: ingest bank records, score them and explain alerts."""

__version__ = "0.1.0"
