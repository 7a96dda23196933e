"""Readers for datasets, delimited text, JSON documents, file stores and HTTP sources."""
