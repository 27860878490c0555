"""Whole jobs: each reads the stores and the retained topic from a folder and returns a DataFrame."""
