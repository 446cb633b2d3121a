"""Loads that build, replace and extend the star schema."""
