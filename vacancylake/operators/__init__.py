"""Batch jobs: analyses, payload preparation, the event log, current state and quality checks."""
