"""Report operations: ingestion, input validation and daily job orchestration."""
