"""Save and load fitted models, so later crawls are scored exactly like the training crawl.

Each model's fields are stored in a single JSON file. Pickle is never used, so loading cannot execute code from it.
"""

import base64
import io
import json

import numpy as np
from pyspark.sql import SparkSession

from tagtide.llm.language_id import LanguageFilters
from tagtide.llm.quality_classifier import FourierFeatures, QualityModel
from tagtide.llm.quality_rules import QualityRules
from tagtide.sources.folders import Folder

Model = QualityModel | QualityRules | LanguageFilters

_MODEL_FILENAME = "model.json"
_MODEL_CLASSES = {
    cls.__name__: cls
    for cls in (QualityModel, FourierFeatures, QualityRules, LanguageFilters)
}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model to a directory on any Spark-accessible storage. Fails if a model already exists there."""
    Folder(spark, path).write_text(_MODEL_FILENAME, json.dumps(model, default=_encoded))


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model from a directory written by :func:`save_model`."""
    return json.loads(
        Folder(spark, path).read_text(_MODEL_FILENAME), object_hook=_decoded
    )


def _encoded(value: object) -> dict:
    if isinstance(value, np.ndarray):
        buffer = io.BytesIO()
        np.save(buffer, value, allow_pickle=False)
        return {"kind": "array", "npy": base64.b64encode(buffer.getvalue()).decode()}
    if type(value) not in _MODEL_CLASSES.values():
        raise TypeError(f"a {type(value).__name__} is no part of a model")
    return {"kind": type(value).__name__, **vars(value)}


def _decoded(fields: dict) -> object:
    kind = fields.pop("kind")
    if kind == "array":
        return np.load(io.BytesIO(base64.b64decode(fields["npy"])), allow_pickle=False)
    return _MODEL_CLASSES[kind](**fields)
