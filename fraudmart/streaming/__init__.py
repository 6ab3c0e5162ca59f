"""Incremental ingestion of arriving feed files and detection on them."""
