"""Structured Streaming jobs and their exactly-once sinks."""
