"""Keep local mirrors of publishers' web folders in sync with their sources."""
