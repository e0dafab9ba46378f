"""Batch jobs that combine operators with I/O and reporting."""
