"""Prediction, clustering and extrapolation models."""
