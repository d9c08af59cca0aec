"""Helpers for building small test tables and comparing results."""

import math
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from stillwatch.sources.tables import SCHEMAS

BASE_TIME = datetime(2025, 3, 3, tzinfo=UTC)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<struct<seen:string,x:int,y:int,w:int,h:int>>": pa.list_(
        pa.struct({"seen": pa.string()} | dict.fromkeys("xywh", pa.int32()))
    ),
}


def at(seconds):
    """Return the timestamp `seconds` after BASE_TIME (the start of a week), or None for None."""
    return None if seconds is None else BASE_TIME + timedelta(seconds=seconds)


def to_offset_seconds(timestamp):
    return (timestamp - BASE_TIME).total_seconds()


def to_arrow_table(rows, schema):
    """Convert dicts or tuples to an Arrow table. Columns missing from a dict are null."""
    fields = [column.split() for column in schema.split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[type_name]) for name, type_name in fields])
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, schema)


def create_df(spark, rows, schema):
    return spark.createDataFrame(to_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_tables(data_dir, **tables):
    """Write input tables to a directory as Parquet files and return its path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(rows, SCHEMAS[name]), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def query_arrow_table(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def query_rows(sql, data_dir):
    return query_arrow_table(sql, data_dir).to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def select_fields(row, *names):
    return {name: row[name] for name in names}


def get_physical_plan(df, mode="formatted"):
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def _row_sort_key(row):
    non_float_fields = [
        (name, v) for name, v in sorted(row.items()) if not isinstance(v, float)
    ]
    return repr(non_float_fields), [
        v for _, v in sorted(row.items()) if isinstance(v, float)
    ]


def _normalize_to_utc(row):
    return {
        k: v.astimezone(UTC) if isinstance(v, datetime) else v for k, v in row.items()
    }


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that a DataFrame or list of dicts matches the expected dicts, ignoring row order."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    actual, expected = (
        sorted(map(_normalize_to_utc, rows), key=_row_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} != {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _get_column_types(table):
    return [
        (f.name, "time" if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]


def assert_matches_sql(df, sql, data_dir):
    actual = df.toArrow()
    expected = query_arrow_table(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{actual.schema}\n{expected.schema}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
