"""Event sources: stored tables, text logs and topics."""
