"""Feed ingestion, validation, publishing and deduplication."""
