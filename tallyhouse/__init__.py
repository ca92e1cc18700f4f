"""Commerce and finance analytics on Spark: ingestion, modelling, incremental refresh and reporting."""

__version__ = "0.1.0"
