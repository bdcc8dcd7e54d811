SELECT * EXCLUDE (status)
FROM reconciliation_stream
WHERE status = 'matched'
