"""Download analyses based on irregular snapshots of cumulative counters.

Each counter is keyed by repository, release and asset.
"""

COUNTER_KEYS = ["repo_id", "release_name", "asset_name"]
