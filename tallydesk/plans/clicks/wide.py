"""Wide-format provider report, with a named and typed column for each block and metric."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    explode,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StructField,
    StructType,
)

from tallydesk.functions.dates import Period, month_to_date
from tallydesk.functions.text import deduplicate_column_names
from tallydesk.plans.clicks.metrics import MONEY
from tallydesk.plans.clicks.provider_report import COLUMN_HEADER, period_cells
from tallydesk.plans.clicks.rules import METRICS, filter_valid_rules, get_report_ids
from tallydesk.plans.clicks.sheets import sheet_columns
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.folders import materialize
from tallydesk.sources.tables import read_table

ROW_COLUMNS = ["report_date", "is_total"]
NO_NAME = "(no name)"


def pivot_report(columns: DataFrame, fill_period: Period | None = None) -> DataFrame:
    """Pivot one report's `sheet_columns` to one row per day with clicks, followed by a total row.

    Blocks are aligned by date, with 0 where a block has no clicks. Counts are integers and spend is decimal. Columns
    are named ``section | product | metric``, with underscores added on name collisions, and carry their full header
    as metadata.

    A large provider has tens of thousands of columns, and ``pivot`` would plan several expressions for each. Instead,
    each day's cells are collected into one array, which is expanded into columns only after the rows are sorted.

    Args:
        fill_period: If set, add a row of zeros for each day in this period that has no clicks.
    """
    header = _collect_header(columns)
    cells = columns.select("column_pos", inline("entries"))
    cells = cells.select(
        "report_date",
        struct("column_pos", col("value").cast(MONEY).alias("value")).alias("cell"),
    )
    if fill_period:
        dates = explode(lit([*fill_period.days, None]).cast("array<date>")).alias(
            "report_date"
        )
        cells = cells.unionByName(
            columns.sparkSession.range(1).select(dates), allowMissingColumns=True
        )
    # Materialize first: Spark takes quadratic time to analyze a wide projection over a plan that explodes arrays.
    daily_cells = materialize(
        cells.groupBy("report_date").agg(collect_list("cell").alias("cells"))
    )
    # Use one partition: a month has at most 32 rows, and every task and file incurs per-column overhead.
    return _pivot_cells(
        daily_cells.coalesce(1).sortWithinPartitions(asc_nulls_last("report_date")),
        header,
    )


def _collect_header(columns: DataFrame) -> list[Row]:
    header = columns.drop("entries").collect()
    if len({column.report_id for column in header}) > 1:
        raise ValueError(
            "Every report has columns of its own, so only one can be pivoted at a time"
        )
    return sorted(header, key=lambda column: column.column_pos)


def _pivot_cells(daily_cells: DataFrame, header: list[Row]) -> DataFrame:
    """Expand each row's ``cells`` array into the header's columns, filling missing values with 0."""
    positions = np.array([column.column_pos for column in header])
    money_flags = [_is_money(column) for column in header]

    def pivot_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dates, cells = batch.columns
            column_pos, values = cells.flatten().flatten()
            cell_indices = np.full((len(positions), len(dates)), -1)
            cell_indices[
                np.searchsorted(positions, column_pos), cells.value_parent_indices()
            ] = np.arange(len(values))
            filled = [
                values.take(pa.array(indices, mask=indices < 0)).fill_null(0)
                for indices in cell_indices
            ]
            typed = [
                column if is_money else column.cast(pa.int64())
                for column, is_money in zip(filled, money_flags)
            ]
            yield pa.record_batch([dates, dates.is_null(), *typed], column_names)

    schema = _build_schema(header)
    column_names = schema.names
    return daily_cells.mapInArrow(pivot_batches, schema)


def _build_schema(header: list[Row]) -> StructType:
    fields = [
        StructField("report_date", DateType()),
        StructField("is_total", BooleanType(), nullable=False),
    ]
    money_type = DataType.fromDDL(MONEY)
    for column, name in zip(
        header, deduplicate_column_names(map(_format_column_title, header), ROW_COLUMNS)
    ):
        metadata = {level: column[level] for level in COLUMN_HEADER}
        fields.append(
            StructField(
                name, money_type if _is_money(column) else LongType(), metadata=metadata
            )
        )
    return StructType(fields)


def _is_money(column: Row) -> bool:
    return METRICS[column.metric] == "spend"


def _format_column_title(column: Row) -> str:
    return " | ".join(
        [
            column.section,
            NO_NAME if column.product is None else column.product,
            column.metric,
        ]
    )


def provider_wide_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    report_id: str | None = None,
    every_day: bool = False,
) -> DataFrame:
    """Return one provider's month-to-date report as a wide, typed table for notebooks and dashboards.

    Defaults to the first report with a valid rule.
    """
    rules = filter_valid_rules(read_table(spark, data_dir, "report_rules"))
    report_ids = get_report_ids(rules)
    if report_id is not None and report_id not in report_ids:
        raise ValueError(f"There is no usable rule for a report {report_id}")
    selected_rules = rules.filter(
        col("report_id").isin(report_ids[:1] if report_id is None else [report_id])
    )
    period = month_to_date(settings.as_of)
    columns = sheet_columns(
        period_cells(spark, data_dir, settings, selected_rules, period)
    )
    return pivot_report(columns, period if every_day else None)
