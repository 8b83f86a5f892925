"""Batch jobs that ingest deliveries and update stored tables. Each is safe to interrupt and rerun.

A job writes its tables to a ``store`` directory. Its ``<name>_query(spark, folder, store)`` function runs it on a
directory of lake tables; if no store is given, it starts with empty state in a scratch directory.
"""
