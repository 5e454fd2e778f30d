"""Multi-step plans with side effects: the incremental change-log store, ingestion and SQL functions."""
