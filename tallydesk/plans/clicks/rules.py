"""Manually maintained rules that configure each provider's report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    lit,
    try_reflect,
    when,
)

from tallydesk.functions.text import normalize_provider_name
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.sliced_table import collect_partition_keys
from tallydesk.sources.tables import read_table

MODES = ["product", "type", "regex"]
# Maps each metric name allowed in a rule to its measure column.
METRICS = {"Clicks": "clicks", "Apps": "apps", "Spend": "spend"}


def with_validation_error(rules: DataFrame) -> DataFrame:
    """Add a ``problem`` column with each rule's first validation error, or null if the rule is valid."""
    valid_metric_count = array_size(array_intersect("metrics", lit(list(METRICS))))
    # Validate patterns with the Java regex engine, which is the one that will run them.
    compiled_pattern = try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), "pattern"
    )
    error = (
        when(_is_violated(col("mode").isin(MODES)), "bad_mode")
        .when(
            _is_violated(
                (valid_metric_count > 0) & (valid_metric_count == array_size("metrics"))
            ),
            "bad_metrics",
        )
        .when(col("mode") != "regex", None)
        .when(
            _is_violated((col("pattern") != "") & compiled_pattern.isNotNull()),
            "bad_pattern",
        )
        .when(_is_violated(col("label") != col("other_label")), "bad_labels")
    )
    return rules.withColumn("problem", error)


def _is_violated(constraint: Column) -> Column:
    return ~constraint.eqNullSafe(True)


def filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Filter to valid rules and apply `with_provider_key`."""
    return with_provider_key(
        with_validation_error(rules).filter("problem IS NULL").drop("problem")
    )


def with_provider_key(rules: DataFrame) -> DataFrame:
    """Normalize ``provider`` into the join key for clicks, keeping the original in ``provider_title``."""
    return rules.withColumns(
        {
            "provider_title": col("provider"),
            "provider": normalize_provider_name("provider"),
        }
    )


def filter_providers_with_rules(activity: DataFrame, rules: DataFrame) -> DataFrame:
    """Filter activity to providers with a valid rule, ahead of aggregation."""
    providers = rules.select(col("provider").alias("ruled_provider"))
    return activity.join(
        providers,
        normalize_provider_name("provider_name") == col("ruled_provider"),
        "left_semi",
    )


def get_report_ids(rules: DataFrame) -> list[str]:
    """Return the distinct report ids in the rules. Each report is stored in its own partition."""
    return [report_id for (report_id,) in collect_partition_keys(rules, ["report_id"])]


def report_rule_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each report rule's validation status and error, if any."""
    return with_validation_error(read_table(spark, data_dir, "report_rules")).select(
        "report_id",
        "product_type",
        "provider",
        col("problem").isNull().alias("accepted"),
        "problem",
    )
