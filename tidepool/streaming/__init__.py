"""Structured Streaming forms of the jobs and restart-safe sinks."""
