"""Output sinks: plain Parquet tables and tables that support row-level updates."""
