"""Data quality: audits that block publishing, plus non-blocking checks and monitors."""
