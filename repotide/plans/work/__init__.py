"""Issue and pull request analyses: backlogs, latency and outcomes."""
