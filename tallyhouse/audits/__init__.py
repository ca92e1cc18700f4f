"""Pipeline audits: data freshness, referential integrity and cross-source reconciliation."""
