"""Performance metrics for app marketing channels."""
