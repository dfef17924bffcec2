"""Audited, published data products, built from the raw tables."""
