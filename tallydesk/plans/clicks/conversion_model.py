"""Click-to-application conversion model."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit, log, weekday, when

from tallydesk.functions.dates import month_to_date
from tallydesk.plans.clicks.metrics import filter_dated_clicks, totals
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.folders import materialize, get_output_dir
from tallydesk.sources.models import ModelStore
from tallydesk.sources.tables import read_table

FEATURES = ["provider", "product_type", "sub_channel", "is_weekend"]
# Feature hashing keeps the model size fixed as providers are added.
NUM_HASH_FEATURES = 2**16
# A Gaussian prior on each coefficient (L2 regularization) shrinks low-volume providers toward the average.
PRIOR_PRECISION = 5.0
_MIN_PROBABILITY = 1e-6


def _with_features(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("is_weekend", weekday("activity_date") >= 5)


def build_training_data(clicks: DataFrame) -> DataFrame:
    """Count labeled clicks by features and outcome, so training does not rescan the raw clicks.

    Adds one pseudo-count with null features per outcome, so a model can be fitted even on empty input.
    """
    counts = (
        _with_features(clicks)
        .filter("converted IN (0, 1)")
        .groupBy(*FEATURES, "converted")
        .agg(*totals("clicks"))
    )
    pseudo_counts = clicks.sparkSession.range(0, 2, 1, 1).selectExpr(
        "int(id) AS converted", "1L AS clicks"
    )
    return counts.unionByName(pseudo_counts, allowMissingColumns=True)


def fit_conversion_model(training_data: DataFrame) -> tuple[PipelineModel, float]:
    """Fit a logistic regression on `build_training_data` output and return it with the overall conversion rate."""
    clicks, conversions = training_data.agg(
        F.sum("clicks"), F.sum(col("clicks") * col("converted"))
    ).first()
    regression = LogisticRegression(
        labelCol="converted",
        weightCol="clicks",
        regParam=PRIOR_PRECISION / clicks,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    return (
        Pipeline(stages=[hasher, regression]).fit(training_data),
        conversions / clicks,
    )


def score_clicks(model: PipelineModel, clicks: DataFrame) -> DataFrame:
    """Return each click's id, outcome and predicted ``probability``, clipped to exclude 0 and 1."""
    probability = vector_to_array(col("probability"))[1]
    clipped = least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    return model.transform(_with_features(clicks)).select(
        "activity_id", "converted", clipped.alias("probability")
    )


def log_loss(probability: Column) -> Column:
    """Return an aggregate expression for the mean log loss over labeled clicks."""
    label = col("converted")
    return -avg(log(when(label == 1, probability).when(label == 0, 1 - probability)))


def train_and_score(
    store: ModelStore, activity: DataFrame, split_date: date
) -> DataFrame:
    """Train on clicks before ``split_date``, save the model, and score the rest with the reloaded model."""
    clicks = filter_dated_clicks(activity)
    model, rate = fit_conversion_model(
        materialize(
            build_training_data(clicks.filter(col("activity_date") < split_date))
        )
    )
    store.save(model)
    scored = score_clicks(
        store.load(), clicks.filter(col("activity_date") >= split_date)
    )
    store.record_errors(
        scored,
        log_loss=log_loss(col("probability")),
        baseline_log_loss=log_loss(lit(rate)),
    )
    return scored


def click_conversion_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict conversion probabilities for this month's clicks with a model trained on earlier months."""
    store = ModelStore(spark, f"{get_output_dir(spark, settings)}/conversion_model")
    return train_and_score(
        store,
        read_table(spark, data_dir, "activity"),
        month_to_date(settings.as_of).start,
    )
