"""Multi-step jobs: the layer refresh, ingestion and incremental runs."""
