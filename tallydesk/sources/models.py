"""Storage for trained models and their evaluation metrics."""

from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession

from tallydesk.sources.journal import CommitLog


class ModelStore:
    """Versioned storage for one model, with one metrics record per evaluation in ``errors``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.errors = CommitLog(spark, f"{folder}/errors")
        self._versions = CommitLog(spark, f"{folder}/journal")

    def save(self, model: PipelineModel) -> None:
        version = f"versions/{uuid4().hex}"
        model.save(f"{self.folder}/{version}")
        self._versions.append({"version": version})

    def load(self) -> PipelineModel:
        """Load the latest successfully saved model."""
        record = self._versions.latest()
        if record is None:
            raise FileNotFoundError(f"No model has been saved to {self.folder}")
        return PipelineModel.load(f"{self.folder}/{record['version']}")

    def record_errors(self, predictions_df: DataFrame, **metrics: Column) -> None:
        """Compute the named aggregate metrics over the predictions and append them to ``errors``."""
        self.errors.append(
            predictions_df.agg(
                *[metric.alias(name) for name, metric in metrics.items()]
            )
            .first()
            .asDict()
        )
