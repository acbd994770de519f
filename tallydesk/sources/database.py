"""Parallel reads from a relational database."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, make_dt_interval, pmod, substring
from pyspark.sql.types import StructType

from tallydesk.functions.dates import Period
from tallydesk.sources.tables import SCHEMAS, table_path


@dataclass(frozen=True)
class Database:
    """JDBC connection settings.

    Attributes:
        url: The JDBC URL.
        options: Additional options for Spark's JDBC source, such as ``user`` and ``password``.
        connections: The maximum number of concurrent connections per read.
        spelling: A SQL template, with ``{}`` for a string column, that distinguishes strings which the collation
            treats as equal. Required for aggregate pushdown; common dialects have a built-in default.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    spelling: str | None = None


def after_timestamp_predicate(column: str, timestamp: datetime) -> str:
    """Build a ``column > timestamp`` predicate for `read_database_table`, using portable JDBC escape syntax."""
    return f"{column} > {{ts '{timestamp.isoformat(sep=' ')}'}}"


def since_date_predicate(column: str, start_date: date) -> str:
    """Build a ``column >= start_date`` predicate, using JDBC escape syntax."""
    return f"{column} >= {{d '{start_date.isoformat()}'}}"


def period_predicate(column: str, period: Period) -> str:
    """Build a predicate for dates within ``period`` (end exclusive), using JDBC escape syntax."""
    return f"{since_date_predicate(column, period.start)} AND {column} < {{d '{period.end.isoformat()}'}}"


def read_query(spark: SparkSession, database: Database, query: str) -> DataFrame:
    """Read the result of a SQL query over a single connection."""
    return _jdbc_reader(spark, database, f"({query}) answer").load()


def read_database_table(
    spark: SparkSession,
    database: Database,
    table: str,
    condition: str = "1 = 1",
    partition_column: str = "id",
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Read the rows matching ``condition`` in parallel, one range of the integer ``partition_column`` per connection.

    Only ``condition`` is pushed down to the database. Later filters run in Spark, because
    database collations often ignore case and trailing spaces. Column names are lowercased, and
    timestamps are returned as stored, without time zone conversion.
    """
    from_clause = f"FROM {table} WHERE {condition}"
    bounds_query = f"SELECT MIN({partition_column}) AS lowest, MAX({partition_column}) AS highest {from_clause}"
    lower_bound, upper_bound = read_query(spark, database, bounds_query).first()

    dtypes = dict(
        read_query(spark, database, f"SELECT {', '.join(columns)} FROM {table}").dtypes
    )
    timestamp_columns = [
        name for name, dtype in dtypes.items() if dtype.startswith("timestamp")
    ]
    select_list = ", ".join(
        _encode_timestamp_ntz(name) if name in timestamp_columns else name
        for name in dtypes
    )
    reader = _jdbc_reader(
        spark, database, f"(SELECT {select_list} {from_clause}) matching"
    )
    if lower_bound is not None:
        reader = reader.options(
            partitionColumn=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=database.connections,
        )
    projection = [
        (_decode_timestamp_ntz(name) if name in timestamp_columns else col(name)).alias(
            name.lower()
        )
        for name in dtypes
    ]
    return reader.load().select(*projection)


def read_with_schema(
    spark: SparkSession,
    database: Database,
    table: str,
    schema: str,
    condition: str = "1 = 1",
) -> DataFrame:
    """Read the columns in ``schema`` and cast them to its types, partitioning the read on the first column."""
    fields = StructType.fromDDL(schema)
    df = read_database_table(
        spark, database, table, condition, fields.names[0], fields.names
    )
    return df.select(*[col(column.name).cast(column.dataType) for column in fields])


def read_input_table(
    spark: SparkSession,
    database: Database,
    table: str,
    source: str | None = None,
    condition: str = "1 = 1",
) -> DataFrame:
    """Read an input table with its declared schema from the database table or view ``source`` (default: ``table``)."""
    return read_with_schema(spark, database, source or table, SCHEMAS[table], condition)


def copy_table(
    spark: SparkSession, database: Database, source: str, data_dir: str, table: str
) -> None:
    """Copy a database table or view with an input table's columns to ``data_dir``. The target must not exist."""
    read_input_table(spark, database, table, source).write.parquet(
        table_path(data_dir, table)
    )


def _encode_timestamp_ntz(column: str) -> str:
    """Build SQL that selects a timestamp as text, since JDBC shifts values in a DST gap of the JVM's time zone.

    A JVM-based database shifts even the text, so the minute of the day is also selected to correct it.
    """
    minute_of_day = f"{{fn HOUR({column})}} * 60 + {{fn MINUTE({column})}}"
    return f"CAST({column} AS CHAR(32)) AS {column}_text, {minute_of_day} AS {column}_minute"


def _decode_timestamp_ntz(column: str) -> Column:
    text = col(f"{column}_text")
    minute_of_day = substring(text, 12, 2).cast("int") * 60 + substring(
        text, 15, 2
    ).cast("int")
    shift_minutes = pmod(
        minute_of_day - col(f"{column}_minute").cast("int"), lit(24 * 60)
    )
    return text.cast("timestamp_ntz") - make_dt_interval(mins=shift_minutes)


def _jdbc_reader(
    spark: SparkSession, database: Database, relation: str
) -> DataFrameReader:
    defaults = {"fetchsize": "10000", "pushDownPredicate": "false"}
    return spark.read.format("jdbc").options(
        **{**defaults, **database.options}, url=database.url, dbtable=relation
    )
