"""Batch jobs that ingest data, update the warehouse and export from it."""
