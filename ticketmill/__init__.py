"""Service-ticket ingestion, profiling and resolution-time models on Apache Spark."""

__version__ = "0.1.0"
