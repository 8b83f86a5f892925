"""Ratings, categories and data quality of the business listings."""
