"""Persist trained models to shared storage so that later runs can skip training."""

from collections.abc import Callable
from dataclasses import fields
from typing import Any, TypeVar

import numpy as np
from pyspark.sql import SparkSession

from tallydesk.sources.journal import CommitLog

Model = TypeVar("Model")


def save_model(spark: SparkSession, model_dir: str, model: Any) -> None:
    """Save a dataclass of arrays and JSON values as the latest model in ``model_dir``. Earlier versions are retained."""
    values = {field.name: getattr(model, field.name) for field in fields(model)}
    array_dtypes = {
        name: value.dtype.str
        for name, value in values.items()
        if isinstance(value, np.ndarray)
    }
    values |= {name: values[name].tolist() for name in array_dtypes}
    CommitLog(spark, model_dir).append(
        {"kind": type(model).__name__, "values": values, "array_types": array_dtypes}
    )


def load_model(
    spark: SparkSession, model_dir: str, model_cls: type[Model]
) -> Model | None:
    """Return the latest model in ``model_dir``, or None if there is none. Files are plain JSON, so loading runs no code."""
    if not (record := CommitLog(spark, model_dir).latest()):
        return None
    if record["kind"] != model_cls.__name__:
        raise ValueError(
            f"{model_dir} holds a {record['kind']}, not a {model_cls.__name__}."
        )
    arrays = {
        name: np.array(record["values"][name], dtype)
        for name, dtype in record["array_types"].items()
    }
    return model_cls(**record["values"] | arrays)


def load_or_train(
    spark: SparkSession,
    model_dir: str | None,
    model_cls: type[Model],
    train_fn: Callable[[], Model],
) -> Model:
    """Load the latest model, or train and save one if none exists. Without ``model_dir``, train without saving."""
    if not model_dir:
        return train_fn()
    if not (model := load_model(spark, model_dir, model_cls)):
        save_model(spark, model_dir, model := train_fn())
    return model
