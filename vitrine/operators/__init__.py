"""Reusable DataFrame operators: enrichment joins, numbering, upserts."""
