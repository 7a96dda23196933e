"""Quarterly time series calculations."""
