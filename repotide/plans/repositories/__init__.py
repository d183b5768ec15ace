"""Cross-repository analyses: owners, forks, user overlap and data quality."""
