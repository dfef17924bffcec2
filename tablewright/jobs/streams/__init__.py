"""Streaming jobs that keep tables up to date from incoming files."""
