"""Predefined jobs and reports, each taking a Spark session and a data directory.

The data directory is read-only. Queries that write tables use an isolated warehouse under
``spark.checkpoint.dir``. Each module has a companion ``*_sql.py`` with reference queries in DuckDB
SQL, written for clarity rather than scale; the tests check that both return the same results.
"""

from datetime import date, datetime

# Default dates, chosen for extracts taken at the end of 2024.
LAST_RECORDED_DAY = date(2024, 12, 31)
LAST_RUN_TIME = datetime(2024, 12, 31, 14, 55)
UPLOAD_DAY = date(2025, 1, 1)
