"""Credit-risk analytics on Apache Spark: from raw loan exports to monitored default models."""

__version__ = "0.1.0"
