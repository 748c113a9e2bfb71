"""Data sinks: partitioned targets, atomically replaced tables and the audit log."""
