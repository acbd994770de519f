"""Helpers for building test inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallydesk.plans.listings.cms import CMS_TABLES
from tallydesk.sources.database import Database
from tallydesk.sources.tables import SCHEMAS, table_path

EARLIER_SUFFIX = "_earlier"
# Schemas for the input tables and an earlier CMS snapshot.
ALL_SCHEMAS = SCHEMAS | {
    name + EARLIER_SUFFIX: SCHEMAS[name] for name in CMS_TABLES[:-1]
}


class Stop(Exception):
    """Raised to simulate a job interruption."""


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_arrow_table(schema, rows), schema)


def table(spark: SparkSession, name: str, *rows: tuple | dict) -> DataFrame:
    """Create a DataFrame from the rows using the named input table's schema."""
    return make_df(spark, SCHEMAS[name], rows)


def write_tables(data_dir: Path, **tables: list[tuple | dict]) -> str:
    """Write every input table to `data_dir` as Parquet and return the path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in ALL_SCHEMAS.items():
        pq.write_table(
            _arrow_table(schema, tables.get(name, [])), table_path(str(data_dir), name)
        )
    return str(data_dir)


def _arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    assert {name for record in records for name in record} <= set(arrow_schema.names)
    return pa.Table.from_pylist(records, arrow_schema)


def embedded_database(df: DataFrame, table_name: str, url: str | None = None) -> str:
    """Write `df` to a table in an in-memory Derby database (a new one by default) and return the JDBC URL."""
    df.sparkSession._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = url or f"jdbc:derby:memory:{uuid4().hex};create=true"
    utc_columns = {
        column: concat(column, lit("Z")).cast("timestamp")
        for column, dtype in df.dtypes
        if "timestamp" in dtype
    }
    with machine_zone(df.sparkSession, "UTC"):
        df.withColumns(utc_columns).toDF(*map(str.upper, df.columns)).write.jdbc(
            url, table_name
        )
    return url


def create_test_database(**tables: DataFrame) -> Database:
    """Create an embedded database with VARCHAR string columns.

    String columns in the Derby tables that Spark creates cannot be compared or grouped.
    """
    url = None
    for name, df in tables.items():
        url = embedded_database(df, "incoming", url)
        varchar_casts = {
            column: f"CAST({column} AS VARCHAR(32672))"
            for column, dtype in df.dtypes
            if dtype == "string"
        }
        columns = ", ".join(
            f"{varchar_casts.get(column, column)} AS {column}" for column in df.columns
        )
        create_sql = (
            f"CREATE TABLE {name} AS SELECT {columns} FROM incoming WITH NO DATA"
        )
        execute(
            df.sparkSession,
            url,
            create_sql,
            f"INSERT INTO {name} SELECT * FROM incoming",
            "DROP TABLE incoming",
        )
    return Database(url, connections=3)


def execute(spark: SparkSession, url: str, *statements: str) -> None:
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    try:
        for statement in statements:
            connection.createStatement().execute(statement)
    finally:
        connection.close()


@contextmanager
def machine_zone(spark: SparkSession, zone: str) -> Iterator[None]:
    """Temporarily set the JVM's default time zone."""
    timezone_cls = spark._jvm.java.util.TimeZone
    original_zone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone(zone))
    try:
        yield
    finally:
        timezone_cls.setDefault(original_zone)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def read_parquet_rows(directory: str) -> list[dict]:
    """Read the rows of a directory's Parquet files in storage order."""
    return [
        row
        for file in sorted(Path(directory).glob("*.parquet"))
        for row in pq.ParquetFile(file).read().to_pylist()
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=_sort_key)


def _sort_key(value: Any) -> tuple:
    if isinstance(value, (list, tuple)):
        return (True, [_sort_key(element) for element in value])
    return (value is not None, round(value, 6) if isinstance(value, float) else value)


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect(config={"threads": 2, "memory_limit": "4GB"}) as connection:
        for name in ALL_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        relation = connection.sql(query)
        return relation.columns, relation.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    columns, expected = run_sql(data_dir, query)
    assert expected, "the input gives the query nothing to return"
    assert df.columns == columns
    assert_same_rows(collect_sorted(df), expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _same_value(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in reversed(original_settings.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
