"""Input exploration: schema inference on raw data and ad hoc SQL queries."""
