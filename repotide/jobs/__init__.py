"""Batch jobs that write data: ingest, load, extract, publish and refresh. All are safe to rerun."""
