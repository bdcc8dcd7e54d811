"""Page view and visitor metrics for the shop."""
