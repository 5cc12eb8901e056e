"""Market-tick analytics on Spark: ingestion, daily metrics, live signals and table maintenance."""

__version__ = "0.1.0"
