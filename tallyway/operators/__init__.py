"""Batch DataFrame transformations."""
