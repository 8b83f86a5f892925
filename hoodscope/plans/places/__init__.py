"""Geospatial analyses based on coordinates rather than postal code boundaries."""
