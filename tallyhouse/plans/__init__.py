"""Multi-table pipelines: scheduled ingestion, warehouse build and refresh, and the dashboard."""
