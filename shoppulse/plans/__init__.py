"""Helpers that tune Spark query execution without changing results."""
