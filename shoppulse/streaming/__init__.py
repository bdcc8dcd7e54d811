"""Shared utilities for streaming jobs: writing a stream to a store, and Spark-managed state."""
