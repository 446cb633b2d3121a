"""Geographic distribution of names and relationships between states."""
