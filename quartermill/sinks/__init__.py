"""Writers for catalog tables, CSV exports, individual files and table upserts."""
