"""Readers and writers for CSV files, GeoJSON, message topics and stored tables."""
