"""Readers: Parquet readings, CSV exports and broker messages (batch and stream)."""
