"""Structured Streaming jobs that update metrics incrementally as activity arrives.

Commits can arrive months after they were authored and old pull requests can still be merged, so no
job sets a watermark: late data is never dropped, and results do not depend on arrival order or
batching. Progress is checkpointed in the store's directory, so a job resumes where it stopped.
"""
