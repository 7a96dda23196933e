"""Series catalog coverage, sector hierarchy and series lineage."""
