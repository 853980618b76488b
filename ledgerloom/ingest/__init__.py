"""Ingest landed JSON Lines into the raw tables: line classification, batch validation and idempotent loading."""
