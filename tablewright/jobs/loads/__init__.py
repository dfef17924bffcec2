"""Jobs that keep tables up to date across multiple runs."""
