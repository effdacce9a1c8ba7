"""Linear discriminant analysis (LDA): a classifier that is fitted in a single pass.

The fit only needs the Gram matrix (the sum of the rows' outer products), which each task accumulates with NumPy. Its
size is quadratic in the number of features and classes, and independent of the row count.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ruckmart.runtime import register_module_by_value

register_module_by_value(__name__)

# Regularises the diagonal, because constant or duplicate features make the covariance matrix singular.
_RIDGE = 1e-6


def _features(batch: pa.RecordBatch, feature_cols: Sequence[str]) -> np.ndarray:
    """Build the feature matrix: signed square roots, to stabilise count variance, and missing-value indicators."""
    values = np.column_stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in feature_cols]
    ).astype(float)
    missing = ~np.isfinite(values)
    values[missing] = 0
    return np.hstack([np.copysign(np.sqrt(np.abs(values)), values), missing])


@dataclass(frozen=True)
class Discriminant:
    """A fitted LDA model with one linear scoring function per class."""

    figures: Sequence[str]
    classes: Sequence[str]
    weights: np.ndarray
    offsets: np.ndarray

    def classify(
        self, df: DataFrame, keep_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        """Return `keep_cols` for each row, plus its highest-scoring class as `output_col`."""

        def predict_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = _features(batch, self.figures) @ self.weights + self.offsets
                yield batch.select(keep_cols).append_column(
                    output_col, pa.array(self.classes).take(scores.argmax(axis=1))
                )

        schema = StructType(
            [*df.select(*keep_cols).schema, StructField(output_col, StringType())]
        )
        return df.select(*keep_cols, *self.figures).mapInArrow(predict_batches, schema)


def fit_discriminant(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, classes: Sequence[str]
) -> Discriminant | None:
    """Fit LDA on rows whose `label_col` is in `classes`. Drop classes with no rows; return None for empty input."""

    def accumulate_gram(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((width, width))
        for batch in batches:
            one_hot = batch[label_col].to_numpy(zero_copy_only=False)[
                :, None
            ] == np.array(classes, dtype=object)
            design = np.hstack([one_hot, _features(batch, feature_cols)])
            partial_gram += design.T @ design
        yield pa.record_batch(
            {"cell": np.arange(partial_gram.size), "total": partial_gram.ravel()}
        )

    width = len(classes) + 2 * len(feature_cols)
    partial_sums = df.select(label_col, *feature_cols).mapInArrow(
        accumulate_gram, "cell long, total double"
    )
    gram = np.zeros((width, width))
    for cell, total in partial_sums.groupBy("cell").agg(F.sum("total")).collect():
        gram.flat[cell] = total

    class_indices = np.flatnonzero(gram.diagonal()[: len(classes)])
    if not class_indices.size:
        return None
    counts = gram[class_indices, class_indices]
    means = gram[class_indices, len(classes) :] / counts[:, None]
    covariance = (
        gram[len(classes) :, len(classes) :] - (means.T * counts) @ means
    ) / counts.sum()
    weights = np.linalg.solve(
        covariance + _RIDGE * np.diag(1 + covariance.diagonal()), means.T
    )
    intercepts = np.log(counts) - np.einsum("cf,fc->c", means, weights) / 2
    return Discriminant(
        feature_cols, [classes[index] for index in class_indices], weights, intercepts
    )
