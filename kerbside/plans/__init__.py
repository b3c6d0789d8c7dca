"""Batch jobs that load and maintain the event log and the data lake."""
