"""Idempotent writers for date-partitioned tables, keyed tables and the dashboard's serving tables."""
