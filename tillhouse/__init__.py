"""A Spark sales warehouse that turns raw feeds into validated tables, a star schema and reports."""
