"""Validate, clean and profile the loaded observations."""
