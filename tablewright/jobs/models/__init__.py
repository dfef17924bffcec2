"""Staging and analytical models of customers, orders and products."""
