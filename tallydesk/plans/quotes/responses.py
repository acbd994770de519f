"""Classify responses by shape and explode their priced records into rows.

Every leaf field is declared as ``variant`` and cast afterwards, so a type mismatch nulls only that field
rather than the whole record. All of this runs in the JVM and needs no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    lit,
    struct,
    transform,
    try_variant_get,
    when,
    zeroifnull,
)

from tallydesk.functions.json_values import (
    parse_digits,
    is_json_object,
    get_json_array,
    parse_json_integer,
    parse_json_string,
    json_string_or_number,
)
from tallydesk.functions.urls import url_host
from tallydesk.operators.nested import (
    with_columns_evaluated_once,
    explode_objects,
    with_parsed_json,
)
from tallydesk.plans.quotes.archive import ResponseArchive
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.tables import ensure_parallelism, read_table

RAW_TEXT = "third_party_response"
PRICE_FIELDS_DDL = "plan: variant, price: struct<cents: variant, currency: variant>"
TRIP_SCHEMA = (
    "struct<reference: variant, trip: struct<destination: variant, days: variant>>"
)
BENEFIT_SCHEMA = "struct<name: variant, cap: variant>"
RECORD_COLUMNS = [
    "response_id",
    "position",
    "shape",
    "insurer",
    "plan",
    "price_cents",
    "currency",
]


@dataclass(frozen=True)
class ResponseShape:
    """A known response format: the JSON path of its records, and their fields beyond `PRICE_FIELDS_DDL`."""

    name: str
    path: str
    extra_fields: str


PREMIUMS = ResponseShape("premiums", "$.premiums", "excess: variant")
QUOTES = ResponseShape(
    "quotes",
    "$.quotes",
    """cover: struct<medical: variant, baggage: struct<limit: variant, insured: variant>>,
    extras: variant, discount: struct<code: variant, percent: variant>""",
)
ENVELOPE = ResponseShape(
    "envelope",
    "$.Envelope.Body.policyResponse.products.product",
    "code: variant, benefits: struct<benefit: variant>",
)
# In order of precedence: the first matching shape is used.
SHAPES = (PREMIUMS, QUOTES, ENVELOPE)

BROKEN_STATUSES = ["missing", "malformed"]
UNUSABLE_STATUSES = [*BROKEN_STATUSES, "other"]


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all responses for parallel parsing. They compress so well that even a small file can be slow to parse."""
    return ensure_parallelism(read_table(spark, data_dir, "quote_responses"), "id")


def with_insurer(responses: DataFrame) -> DataFrame:
    """Rename ``id`` to ``response_id`` and add the request URL's host as ``insurer``."""
    return responses.withColumnRenamed("id", "response_id").withColumn(
        "insurer", url_host("request_url")
    )


def classify_responses(responses: DataFrame, exact_numbers: bool = False) -> DataFrame:
    """Add ``document``, ``status`` (the shape name or failure reason) and ``elements`` (the record array)."""

    def match_shape(shape: ResponseShape) -> Column:
        elements = get_json_array("document", shape.path)
        return when(
            elements.isNotNull(),
            struct(lit(shape.name).alias("name"), elements.alias("elements")),
        )

    first_match = coalesce(*map(match_shape, SHAPES))
    status = (
        when(col("document").isNotNull(), coalesce("_shape.name", lit("other")))
        .when(col(RAW_TEXT).rlike(r"\S"), "malformed")
        .otherwise("missing")
    )
    parsed_df = with_columns_evaluated_once(
        with_parsed_json(with_insurer(responses), RAW_TEXT, exact_numbers),
        _shape=first_match,
    )
    return parsed_df.withColumns(
        {"status": status, "elements": col("_shape.elements")}
    ).drop("_shape")


def record_count() -> Column:
    """Return the number of records in a classified response."""
    return zeroifnull(
        array_size(F.filter("elements", lambda element: is_json_object(element)))
    )


def records(
    classified_df: DataFrame,
    shape: ResponseShape | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Return one row per record, optionally of a single shape, with `RECORD_COLUMNS` and its declared ``fields``.

    Responses that match ``keep`` have no records and are retained as one row with a null ``position``.
    """
    schema = (
        f"struct<{PRICE_FIELDS_DDL}, {shape.extra_fields}>"
        if shape
        else f"struct<{PRICE_FIELDS_DDL}>"
    )
    elements = (
        when(col("status") == shape.name, col("elements")) if shape else col("elements")
    )
    return explode_objects(
        classified_df, elements, "position", "fields", schema, keep
    ).withColumns(
        {
            "shape": col("status"),
            "plan": parse_json_string(col("fields.plan")),
            "price_cents": parse_json_integer(col("fields.price.cents")),
            "currency": parse_json_string(col("fields.price.currency")),
        }
    )


def explode_premiums_with_trip(responses: DataFrame) -> DataFrame:
    """Return one row per record of the premiums-shaped responses, with the document's top-level trip fields."""
    header = try_variant_get("document", "$", TRIP_SCHEMA)
    trip_columns = {
        "quote_reference": parse_json_string(header["reference"]),
        "trip_destination": parse_json_string(header["trip"]["destination"]),
        "trip_days": parse_json_integer(header["trip"]["days"]),
    }
    excess = parse_json_integer(col("fields.excess")).alias("excess")
    premiums = records(
        classify_responses(responses).withColumns(trip_columns), PREMIUMS
    )
    return premiums.select(
        "response_id", "position", *trip_columns, "plan", "price_cents", excess
    )


def explode_envelope_products(
    responses: DataFrame, exact_numbers: bool = False
) -> DataFrame:
    """Return one row per product of the envelope-shaped responses, with its unparsed ``benefits``."""
    return records(classify_responses(responses, exact_numbers), ENVELOPE).select(
        "response_id",
        col("position").alias("product_position"),
        "insurer",
        parse_json_string(col("fields.code")).alias("code"),
        "price_cents",
        coalesce(get_json_array("fields.benefits.benefit"), array()).alias("benefits"),
    )


def benefit_fields(benefit: Column) -> dict[str, Column]:
    """Extract a benefit's name and cap. A non-numeric cap such as ``unlimited`` has text but a null amount."""
    fields = try_variant_get(benefit, "$", BENEFIT_SCHEMA)
    cap = json_string_or_number(fields["cap"])
    return {
        "benefit_name": parse_json_string(fields["name"]),
        "cap_text": cap,
        "cap_amount": parse_digits(cap),
    }


def with_benefit_names(products: DataFrame) -> DataFrame:
    """Replace ``benefits`` with their names, in document order."""
    benefits = F.filter("benefits", lambda benefit: is_json_object(benefit))
    names = transform(benefits, lambda benefit: benefit_fields(benefit)["benefit_name"])
    return products.withColumn("benefit_names", names).drop("benefits")


def explode_envelope_benefits(responses: DataFrame) -> DataFrame:
    """Return one row per benefit of each product in the envelope-shaped responses."""
    products = explode_envelope_products(responses, exact_numbers=True)
    benefits = explode_objects(products, col("benefits"), "benefit_position", "benefit")
    fields = benefit_fields(col("benefit"))
    key_columns = ["response_id", "product_position", "benefit_position"]
    return benefits.withColumns(fields).select(*key_columns, "insurer", "code", *fields)


def quote_response_lookup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    ids: tuple[int, ...] = (27, 28, 29),
) -> DataFrame:
    """Look up raw insurer responses by id for debugging. The id filter is pushed down to the scan."""
    if settings.responses_dir:
        responses = ResponseArchive(spark, settings.responses_dir).fetch(ids)
    else:
        responses = read_table(spark, data_dir, "quote_responses").filter(
            col("id").isin(list(ids))
        )
    return responses.select(col("id").alias("response_id"), "request_url", RAW_TEXT)


def quote_premiums_with_trip(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the offers in premiums-shaped responses, each with the trip it was priced for."""
    return explode_premiums_with_trip(read_responses(spark, data_dir))


def envelope_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the offers in envelope-shaped responses, each with its benefit names."""
    return with_benefit_names(
        explode_envelope_products(read_responses(spark, data_dir))
    )


def envelope_benefits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each benefit and its cap for the offers in envelope-shaped responses."""
    return explode_envelope_benefits(read_responses(spark, data_dir))
