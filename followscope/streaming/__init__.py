"""Structured Streaming jobs: the snapshot log, follower counts, the directory and landed pages."""
