"""Named queries, each taking a SparkSession and the path to a data directory.

Queries bind operators, models and jobs to the directory's tables and to default parameters. They never modify
the directory; any writes go to a new store under the cluster's shared directory. Queries with an exact expected
result have a matching ``<NAME>_SQL`` constant, the DuckDB reference query that the tests compare against.

Queries that accept ``from_totals`` can read a store's pre-aggregated hourly totals instead of scanning its trips.
"""

from datetime import datetime

# Default reference timestamp for queries with a lookback window.
AS_OF = datetime(2024, 1, 30, 12)
