"""Name popularity trends over time."""
