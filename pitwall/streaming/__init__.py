"""Structured Streaming jobs that keep stored tables current as feed drops arrive."""
