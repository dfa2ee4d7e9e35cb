"""Helpers for building test tables and comparing results with expected rows or reference SQL."""

import importlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from basketry.incremental.change_log import BUCKET_BYTES_CONF_KEY
from basketry.scale.skew import HOT_ROWS_SETTING
from basketry.sources.tables import SCHEMAS

# Exercise large-scale code paths on small data: a few rows make a hot key, automatic
# broadcast joins are disabled, and groups span Arrow batches.
LARGE_SCALE_SETTINGS = {
    HOT_ROWS_SETTING: "2",
    BUCKET_BYTES_CONF_KEY: "4096",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(ddl, rows):
    """Build an Arrow table from a DDL schema and tuple or dict rows; missing columns are null."""
    fields = (field.split() for field in ddl.split(","))
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, schema, rows):
    """Build a DataFrame from rows; ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_tables(data_dir, **tables):
    """Write input tables to ``data_dir`` as Parquet and return its path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def get_reference_sql(job):
    """Return the reference SQL for a job, or None if it has none."""
    return getattr(
        importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper(), None
    )


def _sort_table(table):
    float_columns = [
        name for name in table.column_names if table[name].type == pa.float64()
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    sort_keys |= {name: pc.round(table[name], 6) for name in float_columns}
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def assert_same_table(actual, expected):
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if actual[name].type == pa.float64():
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls of {name}"
            actual_values, expected_values = (
                table[name].drop_null().to_numpy() for table in (actual, expected)
            )
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=1e-10, atol=1e-10, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def assert_rows(df, expected):
    """Assert that a DataFrame's rows match the expected tuples in any order, within 1e-6."""

    def sort_key(row):
        return [(value is not None, value) for value in row]

    actual = sorted(map(tuple, df.collect()), key=sort_key)
    assert actual == [
        pytest.approx(row, abs=1e-6) for row in sorted(expected, key=sort_key)
    ]


def make_session(spark, settings):
    """Create a separate Spark session with the given settings."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def to_pandas(df):
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def load(data_dir, name):
    """Read an input table into a pandas DataFrame."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()
