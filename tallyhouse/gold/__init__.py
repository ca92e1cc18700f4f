"""Gold-layer dimension and fact tables for reporting, derived from the business vault."""
