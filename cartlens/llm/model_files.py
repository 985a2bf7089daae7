"""Save and load fitted models so that later batches of a corpus are scored consistently.

A model is a dataclass of arrays, numbers and strings. It is stored as a NumPy archive, so loading it executes no code.
"""

import io
from collections.abc import Callable

import numpy as np
from pyspark.sql import SparkSession

from cartlens import files


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Atomically write the model to a new file."""
    np.savez_compressed(archive := io.BytesIO(), allow_pickle=False, **vars(model))
    files.create(spark, path, archive.getvalue())


def load_model[Model](
    spark: SparkSession, model_class: type[Model], path: str
) -> Model:
    """Load a ``model_class`` instance written by ``save_model``."""

    def deserialise_field(array: np.ndarray):
        if array.ndim == 0:
            return array.item()
        return tuple(array.tolist()) if array.dtype.kind == "U" else array

    with np.load(io.BytesIO(files.read_bytes(spark, path))) as archive:
        return model_class(
            **{name: deserialise_field(array) for name, array in archive.items()}
        )


def load_or_fit_model[Model](
    spark: SparkSession,
    model_class: type[Model],
    model_dir: str | None,
    fit: Callable[[], Model],
) -> Model:
    """Load the model from ``model_dir``, fitting and saving it first if it is missing.

    If ``model_dir`` is None, fit a new model without saving it.
    """
    if model_dir is None:
        return fit()
    if not files.exists(spark, path := f"{model_dir}/{model_class.__name__}.npz"):
        save_model(spark, fit(), path)
    return load_model(spark, model_class, path)
