"""Operational metrics combined across all feeds."""
