"""Willingness-to-pay model trained on quotes, and the price recommendations derived from it."""
