"""Readers, writers and the schemas of the tables they handle."""
