"""Audits, checks and comparisons for the raw tables and their downstream models."""
