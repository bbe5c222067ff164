"""Workspaces, streaming tables, ingest and the layered refresh."""
