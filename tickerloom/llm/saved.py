"""Persist fitted models to shared storage, so later batches are processed exactly like the first.

Each model is one small JSON file. Values round-trip bit for bit, and loading executes no code.
"""

from __future__ import annotations

import json
from dataclasses import fields, is_dataclass
from typing import TypeVar, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from tickerloom import files
from tickerloom.llm.crf import ChainModel
from tickerloom.llm.whitening import Whitening

Model = TypeVar("Model", ChainModel, Whitening)


def save_model(spark: SparkSession, model: ChainModel | Whitening, path: str) -> None:
    """Write a model atomically to a new file. Raises ``FileExistsError`` instead of overwriting."""
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    files.write_text(spark, path, json.dumps({type(model).__name__: _encode(model)}))


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model written by ``save_model``. Raises ``ValueError`` if it is not a ``model_class``."""
    payload = json.loads(files.read_text(spark, path))
    if model_class.__name__ not in payload:
        raise ValueError(f"{path} holds no {model_class.__name__}")
    return _decode(model_class, payload[model_class.__name__])


def _encode(value: object) -> object:
    if is_dataclass(value):
        return {
            field.name: _encode(getattr(value, field.name)) for field in fields(value)
        }
    if isinstance(value, np.ndarray):
        return {
            "type": value.dtype.name,
            "shape": value.shape,
            "values": value.ravel().tolist(),
        }
    return value


def _decode(cls: type, payload: dict | int) -> object:
    if is_dataclass(cls):
        return cls(
            **{
                name: _decode(field_type, payload[name])
                for name, field_type in get_type_hints(cls).items()
            }
        )
    if cls is np.ndarray:
        return np.array(payload["values"], payload["type"]).reshape(payload["shape"])
    return payload
