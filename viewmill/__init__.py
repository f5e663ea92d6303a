"""Video engagement analytics on Spark: ingest, curate, validate and report."""

__version__ = "0.1.0"
