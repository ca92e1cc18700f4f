"""Incremental refresh of individual warehouse tables."""
