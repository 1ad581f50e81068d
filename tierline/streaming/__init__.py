"""Incremental ingestion of files and topics with checkpoints."""
