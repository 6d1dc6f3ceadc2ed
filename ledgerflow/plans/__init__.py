"""End-to-end relations, metrics, refreshes, checks and reports."""
