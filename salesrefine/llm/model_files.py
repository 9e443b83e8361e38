"""Save and load trained models as Parquet, so that training and scoring can run in separate applications.

Saved models are never overwritten: saving to an existing model directory fails.
"""

import json
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from salesrefine.llm.boosting import Forest
from salesrefine.llm.classifier import FEATURE_NAMES
from salesrefine.llm.language_model import LanguageModel
from salesrefine.llm.maxent import Maxent, MaxentConfig
from salesrefine.llm.words import to_list_array
from salesrefine.paths import escape_glob


def _write_arrays(spark: SparkSession, path: str, **arrays: np.ndarray) -> None:
    """Write equal-length vectors and matrices as a table, with a ``position`` column to preserve row order."""

    def to_column(values: np.ndarray) -> np.ndarray | pa.Array:
        return (
            values
            if values.ndim == 1
            else to_list_array(
                values.ravel(), np.arange(len(values) + 1) * values.shape[1]
            )
        )

    table = pa.table({name: to_column(values) for name, values in arrays.items()})
    spark.createDataFrame(
        table.append_column("position", [np.arange(len(table))])
    ).write.parquet(path)


def _read(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Collect arrays saved by ``_write_arrays``. Their size depends on the model's settings, not on the corpus."""

    def to_ndarray(column: pa.Array) -> np.ndarray:
        if pa.types.is_list(column.type):
            return to_ndarray(column.flatten()).reshape(len(column), -1)
        return column.to_numpy(zero_copy_only=False, writable=True)

    table = (
        spark.read.parquet(escape_glob(path))
        .toArrow()
        .sort_by("position")
        .drop_columns("position")
    )
    return {
        name: to_ndarray(table[name].combine_chunks()) for name in table.column_names
    }


def save_classifier(spark: SparkSession, forest: Forest, model_dir: str) -> None:
    """Save a quality classifier with one row per tree. Split features are stored by name, as their order may change."""
    trees = {
        "statistics": np.array(FEATURE_NAMES)[forest.features],
        "thresholds": forest.thresholds,
    }
    _write_arrays(
        spark,
        model_dir,
        **trees,
        leaves=forest.leaves,
        bias=np.full(len(forest.leaves), forest.bias),
    )


def load_classifier(spark: SparkSession, model_dir: str) -> Forest:
    """Load a forest saved by ``save_classifier``, for use with ``classifier.quality_score``."""
    trees = _read(spark, model_dir)
    features = np.vectorize(FEATURE_NAMES.index, [np.int64])(trees["statistics"])
    return Forest(
        float(trees["bias"][0]), features, trees["thresholds"], trees["leaves"]
    )


def save_language_model(
    spark: SparkSession, model: LanguageModel, model_dir: str
) -> None:
    """Save a language model. Settings are written last so that a partially saved model cannot be loaded."""
    maxent = model.maxent
    settings = {
        "shape": asdict(maxent.shape),
        "n_tokens": model.n_tokens,
        "n_distinct": model.n_distinct,
    }
    model.counts.write.parquet(f"{model_dir}/counts")
    spark.createDataFrame(model.frequent).write.parquet(f"{model_dir}/frequent")
    _write_arrays(
        spark,
        f"{model_dir}/classes",
        start=maxent.starts.view(np.int64),
        mass=maxent.masses,
    )
    _write_arrays(
        spark, f"{model_dir}/weights", weights=maxent.weights, uses=maxent.uses
    )
    _write_arrays(spark, f"{model_dir}/settings", json=np.array([json.dumps(settings)]))


def load_language_model(spark: SparkSession, model_dir: str) -> LanguageModel:
    """Load a model saved by ``save_language_model``, for use with ``score_documents``.

    Token counts are read lazily from ``model_dir``.
    """
    settings = json.loads(_read(spark, f"{model_dir}/settings")["json"][0])
    classes = _read(spark, f"{model_dir}/classes")
    state = _read(spark, f"{model_dir}/weights")
    maxent = Maxent(
        MaxentConfig(**settings["shape"]),
        classes["start"].view(np.uint64),
        classes["mass"],
    )
    maxent.weights, maxent.uses = state["weights"], state["uses"]
    counts, frequent_tokens = (
        spark.read.parquet(escape_glob(f"{model_dir}/{name}"))
        for name in ("counts", "frequent")
    )
    sorted_tokens = frequent_tokens.toArrow().sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    return LanguageModel(
        maxent, counts, sorted_tokens, settings["n_tokens"], settings["n_distinct"]
    )
