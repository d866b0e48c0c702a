"""Save and load trained language, quality or toxicity models to score new documents consistently.

A model is stored as a single JSON file of weights, so loading it does not execute code.
"""

from __future__ import annotations

from dataclasses import is_dataclass
from typing import Any, TypeVar, get_origin, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from snapmart.sources.files import Files

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write `model` to `path`, which must not already exist."""
    fs = Files(spark, path)
    if fs.exists(path):
        raise FileExistsError(path)
    fs.write_json(path, {"kind": type(model).__name__, "weights": _serialize(model)})


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a `model_class` instance from `path`. Its scores match the saved model's exactly."""
    payload = Files(spark, path).read_json(path)
    if payload is None:
        raise FileNotFoundError(f"there is no complete model at {path}")
    if payload["kind"] != model_class.__name__:
        raise ValueError(
            f"{path} holds a {payload['kind']}, not a {model_class.__name__}"
        )
    return _deserialize(model_class, payload["weights"])


def _serialize(value: Any) -> Any:
    if is_dataclass(value):
        return {
            name: _serialize(field_value) for name, field_value in vars(value).items()
        }
    if isinstance(value, np.ndarray):
        return {
            "type": value.dtype.name,
            "shape": value.shape,
            "values": value.ravel().tolist(),
        }
    return value.item() if isinstance(value, np.generic) else value


def _deserialize(target_type: Any, data: Any) -> Any:
    if is_dataclass(target_type):
        field_types = get_type_hints(target_type)
        return target_type(
            **{
                name: _deserialize(field_type, data[name])
                for name, field_type in field_types.items()
            }
        )
    if target_type is np.ndarray:
        return np.array(data["values"], data["type"]).reshape(data["shape"])
    return (get_origin(target_type) or target_type)(data)
