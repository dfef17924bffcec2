"""Semantic model definitions and the jobs that query them."""
