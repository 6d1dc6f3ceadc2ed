"""Declared schemas, readers, the versioned table store and the quarantine."""
