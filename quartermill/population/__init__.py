"""Population data ingested from a JSON API, and population-based series metrics."""
