"""Mirror health metrics derived from the log of past sync runs."""
