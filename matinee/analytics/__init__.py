"""Descriptive analytics over ratings, the catalogue, users and tags."""
