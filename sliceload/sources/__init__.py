"""Data sources: directories, catalog tables, relational databases and file deliveries."""
