"""Customer marts and data-quality monitoring on Spark.

Shops upload customer records as CSV files. The records pass through four layers: *raw* (text as
uploaded), *clean* (one row per customer), *marts* (signups per day and month) and *ops* (daily
quality metrics and the alerts raised on them).
"""
