"""Marketplace order warehouse on Spark.

Consolidates four order systems into one feed, maintains a star schema of
three dimensions and one fact by upsert, and keeps a monthly customer
report mart current with incremental refreshes driven by load times.
"""

__version__ = "0.1.0"
