"""Structured Streaming jobs: change feeds and file pickup."""
