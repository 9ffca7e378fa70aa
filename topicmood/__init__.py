"""Per-topic sentiment classification of short messages on Apache Spark."""

__version__ = "0.1.0"
