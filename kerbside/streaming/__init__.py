"""Structured Streaming jobs on the event log, and batch analyses of their alert rules."""
