"""Column expressions: keys, lineage, status rules and day boundaries."""
