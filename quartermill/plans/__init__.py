"""The daily job, and its individual steps as standalone queries."""
