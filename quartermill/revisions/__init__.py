"""Process revision notices, which upsert or withdraw individual cells after the initial release."""
