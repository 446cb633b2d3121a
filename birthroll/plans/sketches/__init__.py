"""Memory-efficient approximate aggregations of the state feed."""
