"""Intermediate report stages exposed as tables, for tracing a metric back to its source rows."""
