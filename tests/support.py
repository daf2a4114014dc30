"""Test helpers for building small tables and comparing rows."""

from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa

from tallymart import tables

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

SHOP_HISTORY_SCHEMA = f"shop_id bigint, {tables.QUALITY.schema}"


def day(day_of_year):
    """Return the date for a 1-based day of the year 2024."""
    return date(2024, 1, 1) + timedelta(days=day_of_year - 1)


def at(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp)


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples of leading columns. Missing columns are null."""
    fields = [field.split() for field in schema.split(",")]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(names, row, strict=False))
            for row in rows
        ],
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields]),
    )


def make_df(spark, schema, rows):
    schema = getattr(schema, "schema", schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_raw_df(spark, records):
    """Build a raw DataFrame from (id, email, timestamp string[, shop, file, load time]) tuples."""
    default_metadata = (1, 1, at("2024-01-01"))
    return make_df(
        spark,
        tables.RAW,
        [(*record, *default_metadata[len(record) - 3 :]) for record in records],
    )


def to_row_multiset(rows, *columns):
    """Convert a DataFrame, Arrow table or list to an order-independent Counter of row tuples."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        projected = rows.select(columns) if columns else rows
        rows = zip(*(column.to_pylist() for column in projected.columns), strict=True)
    return Counter(rows)


def run_sql(statement, data_dir):
    """Run DuckDB SQL over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def upload(inbox, file_id, content, shop_id=1, uploaded_at="20240105T010000"):
    path = Path(inbox) / f"{uploaded_at}_shop{shop_id}_file{file_id}.csv"
    path.write_bytes(content.encode())
    return path
