"""Models that impute values missing from the address classifier or from user entries."""
