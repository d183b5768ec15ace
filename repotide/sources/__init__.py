"""Schemas, table storage, and the parsers that convert raw JSON into typed rows."""
