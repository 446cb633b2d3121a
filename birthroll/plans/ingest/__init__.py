"""Unpacking, routing and parsing of raw deliveries."""
