"""Ingest mirrored text files into tables."""
