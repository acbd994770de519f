"""Compare insurers by price, benefits and reliability."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    isnull,
    lower,
    posexplode_outer,
    row_number,
    sha2,
    sort_array,
    struct,
    to_date,
    transform,
    when,
    zeroifnull,
)

from tallydesk.functions.dates import utc_to_local, format_compact_timestamp
from tallydesk.functions.urls import extract_query_parameter
from tallydesk.operators.joins import join_skewed_lookup
from tallydesk.operators.nested import with_columns_evaluated_once
from tallydesk.operators.sketches import approx_quantiles
from tallydesk.plans.quotes.responses import (
    BROKEN_STATUSES,
    RAW_TEXT,
    benefit_fields,
    classify_responses,
    explode_envelope_products,
    read_responses,
    record_count,
    records,
)
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.folders import materialize


def offers(responses: DataFrame, **query_params: str) -> DataFrame:
    """Return the records that have a price. Each keyword adds a column from a query parameter of the request URL."""
    param_columns = {
        column: extract_query_parameter("request_url", name)
        for column, name in query_params.items()
    }
    return records(classify_responses(responses.withColumns(param_columns))).filter(
        "price_cents IS NOT NULL"
    )


def find_cheapest_offers(responses: DataFrame) -> DataFrame:
    """Return the cheapest offer per search and currency, with the best price from any other insurer.

    Offers are pre-aggregated to one per insurer, so a heavily retried search does not skew the window.
    """
    search_key = ["search_id", "currency"]
    offer = struct("price_cents", "response_id", "position", "plan")
    ranked_offers = (
        offers(responses, search_id="search")
        .filter("insurer IS NOT NULL AND search_id != ''")
        .groupBy(*search_key, "insurer")
        .agg(count("*").alias("offers"), F.min(offer).alias("best"))
        .withColumn(
            "place", row_number().over(Window.partitionBy(*search_key).orderBy("best"))
        )
    )

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("place") == rank, col(column)))

    return ranked_offers.groupBy(*search_key).agg(
        F.sum("offers").alias("offers"),
        count("*").alias("insurers"),
        value_at_rank(1, "insurer").alias("best_insurer"),
        value_at_rank(1, "best.plan").alias("best_plan"),
        value_at_rank(1, "best.price_cents").alias("best_cents"),
        value_at_rank(2, "best.price_cents").alias("rival_cents"),
    )


def compute_price_bands(responses: DataFrame) -> DataFrame:
    """Return the exact price range and approximate p10, p50 and p90 per insurer, destination and currency."""
    return (
        offers(responses, destination="dest")
        .filter("insurer IS NOT NULL")
        .groupBy("insurer", "destination", "currency")
        .agg(
            count("*").alias("offers"),
            F.min("price_cents").alias("min_cents"),
            *approx_quantiles(
                "price_cents",
                rank_error=0.01,
                p10_cents=0.1,
                p50_cents=0.5,
                p90_cents=0.9,
            ),
            F.max("price_cents").alias("max_cents"),
        )
    )


def compute_benefit_coverage(responses: DataFrame) -> DataFrame:
    """Return the count and share of each insurer's quoted products that have each benefit, and its range of caps.

    Duplicate benefits are detected within each product's row, so the counts are plain sums and partial
    aggregation emits only one row per insurer and benefit from each task.
    """

    def parse_benefit(benefit: Column) -> Column:
        fields = benefit_fields(benefit)
        is_capped = ~fields["cap_text"].eqNullSafe("unlimited")
        return struct(
            lower(fields["benefit_name"]).alias("benefit"),
            is_capped.alias("is_capped"),
            fields["cap_amount"].alias("cap"),
        )

    products = explode_envelope_products(responses, exact_numbers=True).filter(
        "insurer IS NOT NULL"
    )
    # Sorting makes duplicates of a benefit adjacent, with any unlimited entry first.
    product_benefits = with_columns_evaluated_once(
        products, mentions=sort_array(transform("benefits", parse_benefit))
    )
    is_first = ~col("mention.benefit").eqNullSafe(
        get("mentions", col("index") - 1)["benefit"]
    )
    counts = materialize(
        product_benefits.select(
            "insurer",
            "mentions",
            posexplode_outer("mentions").alias("index", "mention"),
        )
        .groupBy("insurer", "mention.benefit")
        .agg(
            count_if(zeroifnull("index") == 0).alias("products_begun"),
            count_if(is_first).alias("products"),
            F.min("mention.cap").alias("min_cap"),
            F.max("mention.cap").alias("max_cap"),
            count_if(is_first & ~col("mention.is_capped")).alias("unlimited_products"),
        )
    )
    insurer_totals = counts.groupBy("insurer").agg(
        F.sum("products_begun").alias("quoted")
    )
    return (
        join_skewed_lookup(
            counts.filter("benefit IS NOT NULL"), insurer_totals, ["insurer"]
        )
        .withColumn("product_share", col("products") / col("quoted"))
        .select(
            "insurer",
            "benefit",
            "products",
            "product_share",
            "min_cap",
            "max_cap",
            "unlimited_products",
        )
    )


def compute_daily_health(responses: DataFrame, time_zone: str) -> DataFrame:
    """Count the responses that had offers, had none, or were broken, per local date and insurer."""
    received_at = utc_to_local("created_at", time_zone)
    responses_count = count("*")
    usable_count = count_if(record_count() > 0)
    broken_count = count_if(col("status").isin(BROKEN_STATUSES))
    return (
        classify_responses(responses)
        .groupBy(to_date(received_at).alias("local_date"), "insurer")
        .agg(
            responses_count.alias("responses"),
            usable_count.alias("usable"),
            (responses_count - usable_count - broken_count).alias("no_offer"),
            broken_count.alias("broken"),
            # Take the max in UTC, because local time goes backwards when daylight saving ends.
            format_compact_timestamp(
                utc_to_local(F.max("created_at"), time_zone)
            ).alias("last_stamp"),
        )
    )


def retries(responses: DataFrame) -> DataFrame:
    """Count duplicate responses (same request URL and body) per insurer.

    Only ``retries`` have records, which get double-counted; ``empty_retries`` have none. A response without a URL
    is never treated as a duplicate. Bodies are compared by SHA-256 digest to avoid shuffling them.
    """
    occurrences = col("count")
    has_records = col("has_records")
    fallback_key = when(isnull("request_url"), col("response_id"))
    return (
        classify_responses(responses)
        .withColumn("has_records", record_count() > 0)
        .groupBy(
            "insurer", "request_url", fallback_key, sha2(RAW_TEXT, 256), has_records
        )
        .count()
        .groupBy("insurer")
        .agg(
            F.sum(occurrences).alias("responses"),
            F.sum(when(has_records, occurrences - 1).otherwise(0)).alias("retries"),
            F.sum(when(has_records, 0).otherwise(occurrences - 1)).alias(
                "empty_retries"
            ),
            F.max(occurrences).alias("most_copies"),
        )
    )


def cheapest_quote_per_search(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the cheapest insurer for each search, with its price and the runner-up's price."""
    return find_cheapest_offers(read_responses(spark, data_dir))


def approx_quote_price_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the typical price range per insurer and destination using quantile sketches."""
    return compute_price_bands(read_responses(spark, data_dir))


def insurer_benefit_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the share of each insurer's offers that include each benefit, and the range of caps."""
    return compute_benefit_coverage(read_responses(spark, data_dir))


def insurer_daily_health(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each insurer's reliability by local date, to detect outages or broken integrations."""
    return compute_daily_health(read_responses(spark, data_dir), settings.time_zone)


def quote_retry_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each insurer's duplicate responses, which are double-counted in offer counts and price bands."""
    return retries(read_responses(spark, data_dir))
