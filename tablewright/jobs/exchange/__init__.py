"""Jobs that ingest data from files and external systems and export it to downstream consumers."""
