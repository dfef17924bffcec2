"""Jobs that profile the raw tables to inform model design."""
