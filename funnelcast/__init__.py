"""Purchase-conversion features, training, live scoring and monitoring on Apache Spark."""

__version__ = "0.1.0"
