"""Finance dashboard reports, each computed from fact tables for a reporting period."""
