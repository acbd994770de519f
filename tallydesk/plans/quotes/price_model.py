"""Predict insurers' trip prices as a fallback for failed or implausible responses."""

from datetime import datetime, time

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    zeroifnull,
)

from tallydesk.functions.dates import timestamp_ntz_literal, month_to_date
from tallydesk.functions.json_values import parse_digits
from tallydesk.plans.quotes.comparisons import offers
from tallydesk.plans.quotes.responses import read_responses
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.folders import materialize, get_output_dir
from tallydesk.sources.models import ModelStore

CATEGORICAL_FEATURES = ["insurer", "plan", "currency", "dest"]
# Numeric request fields, mapped to the typical value that each is centred on.
NUMERIC_FEATURE_BASELINES = {"days": 12, "age": 45, "travellers": 2}
FEATURES = [
    *CATEGORICAL_FEATURES,
    *(
        f"{prefix}_{name}"
        for name in NUMERIC_FEATURE_BASELINES
        for prefix in ("scaled", "unreadable")
    ),
]
# Feature hashing keeps the model size fixed as plans and destinations are added.
HASH_SLOTS = 2**16
_LOG_CENTS_RANGE = (0.0, 43.0)


def build_price_features(responses: DataFrame) -> DataFrame:
    """Return the records with a positive price, along with their `FEATURES`.

    Numeric values are not clipped. Log scaling keeps outliers from dominating the fit, and the large offset
    for age keeps its transform almost linear over realistic ages. Unparseable values set an indicator feature.
    """
    numeric_features = {}
    for name, baseline in NUMERIC_FEATURE_BASELINES.items():
        value = parse_digits(col(name))
        offset = 500.0 if name == "age" else 0.5
        scaled = (
            log((value + offset) / (baseline + offset)) * (baseline + offset) / baseline
        )
        numeric_features |= {
            f"scaled_{name}": zeroifnull(scaled),
            f"unreadable_{name}": value.isNull().cast("double"),
        }
    priced_df = offers(
        responses, **{name: name for name in ("dest", *NUMERIC_FEATURE_BASELINES)}
    ).filter("price_cents > 0")
    return priced_df.withColumns(numeric_features).select(
        "response_id", "position", "price_cents", "created_at", *FEATURES
    )


def fit_price_model(features_df: DataFrame) -> PipelineModel:
    """Fit a linear regression on log price, since insurers multiply a base rate by one factor per feature.

    Rows with identical features are aggregated into weighted samples, which gives the same fit from far fewer
    rows. A dummy sample with null features and negligible weight lets the fit succeed on an empty training set.
    """
    samples_df = features_df.groupBy(*FEATURES).agg(
        avg(log("price_cents")).alias("label"), count("*").alias("weight")
    )
    dummy_df = features_df.sparkSession.range(0, 1, 1, 1).selectExpr(
        "ln(10000) AS label", "1e-6 AS weight"
    )
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=HASH_SLOTS
    )
    regression = LinearRegression(
        weightCol="weight", regParam=1e-4, maxIter=30, tol=1e-4
    )
    return Pipeline(stages=[hasher, regression]).fit(
        materialize(samples_df.unionByName(dummy_df, allowMissingColumns=True))
    )


def predict_prices(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    min_log_cents, max_log_cents = _LOG_CENTS_RANGE
    predicted = exp(
        least(greatest("prediction", lit(min_log_cents)), lit(max_log_cents))
    )
    return model.transform(features_df).select(
        "response_id", "position", "price_cents", predicted.alias("predicted_cents")
    )


def median_relative_error(predicted: Column) -> Column:
    return percentile_approx(
        F.abs(predicted - col("price_cents")) / col("price_cents"), 0.5
    )


def train_and_predict(
    model_store: ModelStore, responses: DataFrame, split_time: datetime
) -> DataFrame:
    """Train on the responses before ``split_time``, save the model, and score the rest with the reloaded model."""
    features_df = materialize(build_price_features(responses))
    is_training = col("created_at") < timestamp_ntz_literal(split_time)
    model_store.save(fit_price_model(features_df.filter(is_training)))
    predictions_df = predict_prices(
        model_store.load(), features_df.filter(~is_training)
    )
    median_price = (
        features_df.filter(is_training)
        .agg(percentile_approx("price_cents", 0.5))
        .first()[0]
    )
    model_store.record_errors(
        predictions_df,
        median_relative_error=median_relative_error(col("predicted_cents")),
        baseline_median_relative_error=median_relative_error(lit(median_price)),
    )
    return predictions_df


def quote_price_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the price of each of this month's offers with a model trained on earlier months."""
    model_store = ModelStore(spark, f"{get_output_dir(spark, settings)}/price_model")
    split_time = datetime.combine(month_to_date(settings.as_of).start, time.min)
    return train_and_predict(model_store, read_responses(spark, data_dir), split_time)
