"""Publish models as tables and keep them up to date: refresh strategies, audit checks and deployments."""
