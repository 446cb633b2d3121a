"""Revisions and new editions of the state counts."""
