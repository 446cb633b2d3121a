"""Exports of the star schema to files and databases."""
