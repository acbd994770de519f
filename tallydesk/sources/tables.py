"""Schemas, readers and schema validation for the site's input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallydesk.functions.dates import timestamp_ntz_literal

SCHEMAS = {
    "activity": """
        activity_id bigint, activity_date date, occurred_at timestamp_ntz, source string,
        provider_name string, product_type string, product_name string, converted int,
        earnings_per_e2e decimal(18,2), page string, sub_channel string, loaded_at timestamp_ntz""",
    "products": """
        product_id bigint, product_type string, product_name string, provider_id bigint,
        provider_name string, product_group_id bigint, product_group_name string""",
    "report_rules": """
        report_id string, provider string, product_type string, mode string, metrics array<string>,
        pattern string, label string, other_label string""",
    "cms_pages": """
        id bigint, path string, is_published int, published_at timestamp_ntz,
        page_updated_at timestamp_ntz, updater_id bigint, cms_template_id bigint""",
    "cms_components": "id bigint, hidden int",
    "cms_entities": """
        id bigint, cms_page_id bigint, cms_component_entity_id bigint, cms_component_prop_id int,
        published_content string""",
    "cms_authors_pages": "cms_page_id bigint, cms_author_id bigint",
    "cms_names": "id bigint, kind string, name string",
    "field_changes": """
        id bigint, product_type string, product_id bigint, field_name string, field_value string,
        previous_field_value string, state string, scheduled_at timestamp_ntz,
        updated_at timestamp_ntz, loaded_at timestamp_ntz""",
    "links": "id bigint, product_type string, product_id bigint, active int",
    "link_versions": """
        id bigint, link_id bigint, product_type string, product_id bigint, active int,
        created_at timestamp_ntz""",
    "quote_responses": "id bigint, request_url string, third_party_response string, created_at timestamp_ntz",
}

# Session config key that enables schema validation in `read_table`, at the cost of one small job per read.
CHECK_EVERY_READ = "spark.tallydesk.checkEveryRead"


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, suffix: str = ""
) -> DataFrame:
    """Read ``<data_dir>/<table_name><suffix>.parquet`` (a file or directory) with the table's declared schema."""
    path = table_path(data_dir, table_name + suffix)
    if spark.conf.get(CHECK_EVERY_READ, "false") == "true":
        check_schema(spark.read.parquet(path), table_name)
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def ensure_parallelism(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition across all cores before expensive per-row work, unless there are already enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, unique_column)
        if df.rdd.getNumPartitions() <= parallelism // 2
        else df
    )


def read_table_stream(
    spark: SparkSession, source_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def check_schema(df: DataFrame, table_name: str) -> None:
    """Raise `SchemaError` if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SCHEMAS[table_name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


def check_tables(
    spark: SparkSession, data_dir: str, *table_names: str, suffix: str = ""
) -> None:
    """Validate table schemas before a job writes anything, since `read_table` reads missing columns as nulls."""
    for table_name in table_names:
        check_schema(
            spark.read.parquet(table_path(data_dir, table_name + suffix)), table_name
        )


def filter_loaded_as_of(df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows loaded at or before ``as_of``."""
    return df.filter(col("loaded_at") <= timestamp_ntz_literal(as_of))
