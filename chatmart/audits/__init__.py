"""Data quality audits for ingestion failures, load coverage, source drift and integrity."""
