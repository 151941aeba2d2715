"""Continuous versions of the ingest, counting and concept filter jobs."""
