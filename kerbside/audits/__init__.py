"""Data-quality audits of the event log and of each lake layer."""
