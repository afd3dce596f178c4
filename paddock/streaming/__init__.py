"""Incremental runs: checkpointed ingest streams and bucketed change application."""
