"""Standalone DataFrame transformations for factor research."""
