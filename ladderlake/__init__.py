"""ladderlake: a Spark-native warehouse for competitive battle statistics.

Raw landed files (directory listings, monthly usage / leads / metagame text
reports, nested "chaos" JSON statistics, replay search pages and battle logs)
are parsed with built-in Spark expressions into a 17-table Parquet warehouse,
loaded incrementally and idempotently, and queried through DataFrames and
Spark SQL.
"""

__version__ = "0.1.0"
