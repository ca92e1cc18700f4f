"""Readers for source exports, and I/O for the tables and files that jobs persist."""
