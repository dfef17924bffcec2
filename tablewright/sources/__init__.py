"""Data sources and sinks: files, databases, the catalog and the table store."""
