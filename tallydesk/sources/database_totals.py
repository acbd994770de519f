"""Daily aggregations pushed down to the database, so that the underlying rows are never transferred."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallydesk.functions.dates import Period
from tallydesk.sources.database import (
    Database,
    read_query,
    since_date_predicate,
    period_predicate,
)

# Collations may ignore case or trailing spaces. These per-dialect expressions distinguish such strings.
EXACT_MATCH_TEMPLATES = {
    "derby": "LENGTH({})",
    "mariadb": "CAST({} AS BINARY)",
    "mysql": "CAST({} AS BINARY)",
    "postgresql": "CONVERT_TO({}, 'UTF8')",
    "sqlserver": "HASHBYTES('SHA2_256', {})",
}


def read_daily_totals(
    spark: SparkSession,
    database: Database,
    table: str,
    date_column: str,
    group_columns: Sequence[str],
    aggregates: Mapping[str, str],
    period: Period | None = None,
    condition: str = "1 = 1",
    open_ended: bool = False,
) -> DataFrame:
    """Return one row per date and group. Each connection aggregates its own date range.

    Each range is a separate query. Wrapping one shared query in a range filter would make some
    databases aggregate the whole period on every connection.

    Args:
        date_column: The date column. Dates are fetched as strings to avoid JDBC time zone conversion.
        group_columns: The string columns to group by. They are compared exactly, and nulls form their own group.
        aggregates: SQL aggregate expressions, keyed by output column name.
        period: The date range to read. Defaults to the table's full range.
        condition: The SQL row filter. It may match more rows than it would in Spark, so group by any string
            column that it references and reapply the filter in Spark.
        open_ended: Whether the last connection also aggregates all dates after the period.
    """
    exact_match_template = _get_exact_match_template(database)
    group_by = ", ".join(
        [date_column, *group_columns, *map(exact_match_template.format, group_columns)]
    )
    select_list = ", ".join(
        [
            f"{_cast_date_to_string(date_column)} AS day_text",
            *group_columns,
            *(f"{sql} AS {name}" for name, sql in aggregates.items()),
        ]
    )
    date_ranges = (
        period or _get_date_range(spark, database, table, date_column)
    ).split(database.connections)
    predicates = [
        period_predicate(date_column, date_range) for date_range in date_ranges
    ]
    if open_ended:
        predicates[-1] = since_date_predicate(date_column, date_ranges[-1].start)
    queries = [
        f"SELECT {select_list} FROM {table} WHERE ({condition}) AND {predicate} GROUP BY {group_by}"
        for predicate in predicates
    ]
    df = reduce(
        DataFrame.union, [read_query(spark, database, query) for query in queries]
    )
    return df.toDF(date_column, *group_columns, *aggregates).withColumn(
        date_column, col(date_column).cast("date")
    )


def _get_exact_match_template(database: Database) -> str:
    if not (
        template := database.spelling
        or EXACT_MATCH_TEMPLATES.get(database.url.split(":")[1].lower())
    ):
        raise ValueError(
            "Give this kind of database a spelling, or it may add up the totals of different names"
        )
    return template


def _get_date_range(
    spark: SparkSession, database: Database, table: str, date_column: str
) -> Period:
    bounds_query = f"SELECT {_cast_date_to_string(f'MIN({date_column})')} AS lowest, {_cast_date_to_string(f'MAX({date_column})')} AS highest FROM {table}"
    min_date, max_date = (
        date.fromisoformat(text or "1970-01-01")
        for text in read_query(spark, database, bounds_query).first()
    )
    return Period(min_date, max_date + timedelta(days=1))


def _cast_date_to_string(date_expr: str) -> str:
    return f"CAST({date_expr} AS CHAR(10))"
