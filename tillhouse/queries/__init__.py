"""Jobs and reports, each exposed as a function that takes `(spark, snapshot)` and returns a DataFrame.

The snapshot is read-only. Jobs that write use a scratch lake and return the data read back from it.
Where a result can be specified exactly, a `*_SQL` constant next to the function provides an independent
DuckDB reference query, and the tests compare the two results.
"""

from datetime import UTC, datetime

# Run timestamp for jobs executed on a snapshot, fixed so that results are reproducible.
RUN_TIME = datetime(2026, 1, 5, tzinfo=UTC)
