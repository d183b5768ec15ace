"""Activity metrics for source repositories, built on Apache Spark."""

__version__ = "0.1.0"
