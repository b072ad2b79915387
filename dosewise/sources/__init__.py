"""Readers and writers of the plant tables, the gateway feed and the landing zone."""
