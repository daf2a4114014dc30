"""Window specs and gap filling for time series with at most one row per date.

The length of such a series is bounded by its date range, regardless of how many records were
aggregated into it, so a window over one series stays small even without a partition key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def date_ordered_window(date_col: str, by: Sequence[str] = ()) -> WindowSpec:
    """Return a per-series window ordered by date; its frame ends at the current date, inclusive."""
    return Window.partitionBy(*by).orderBy(date_col)


def day_range_window(
    date_col: str, start_offset: int, end_offset: int, by: Sequence[str] = ()
) -> WindowSpec:
    """Return a window from ``start_offset`` to ``end_offset`` calendar days after the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(start_offset, end_offset)
    )


def fill_missing_dates(
    series: DataFrame,
    date_col: str,
    count_cols: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Add rows for the missing dates between the first and last date of each series.

    In added rows, ``count_cols`` are 0 and all other columns are forward-filled. Each row is
    exploded into the dates before the next row, which avoids a join with a calendar table.
    """
    end_date = F.coalesce(
        F.date_sub(F.lead(date_col).over(date_ordered_window(date_col, by)), 1),
        F.col(date_col),
    )
    zero_filled = {
        column: F.expr(f"if(_day = {date_col}, {column}, 0)") for column in count_cols
    }
    date_ranges = series.withColumn("_until", end_date)
    if by:
        # Spark sizes tasks by their input, but the explode below multiplies the row count.
        date_ranges = date_ranges.repartition(
            series.sparkSession.sparkContext.defaultParallelism, *by
        )
    return (
        date_ranges.withColumn("_day", F.explode(F.sequence(date_col, "_until")))
        .withColumns({**zero_filled, date_col: F.col("_day")})
        .select(series.columns)
    )


def expand_dates(
    df: DataFrame, date_col: str, start_offset: int, end_offset: int
) -> DataFrame:
    """Shift each row by every day offset from ``start_offset`` to ``end_offset``, then deduplicate."""
    date_range = F.sequence(
        F.date_add(date_col, start_offset), F.date_add(date_col, end_offset)
    )
    return df.withColumn(date_col, F.explode(date_range)).distinct()


def with_moving_medians(
    series: DataFrame, value_cols: Sequence[str], window: WindowSpec
) -> DataFrame:
    """Add ``<name>_median``, the median of each column's non-null values over a small window.

    Sorting a few values is about twice as fast as Spark's ``percentile``, which builds a map.
    """
    sorted_arrays = {
        f"{name}_median": F.sort_array(F.collect_list(name).over(window))
        for name in value_cols
    }
    return series.withColumns(sorted_arrays).withColumns(
        {column: sorted_array_median(column) for column in sorted_arrays}
    )


def sorted_array_median(array_col: str) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    low_index = f"int((size({array_col}) - 1) / 2)"
    high_index = f"int(size({array_col}) / 2)"
    return F.expr(
        f"get({array_col}, {low_index}) / 2 + get({array_col}, {high_index}) / 2"
    )
