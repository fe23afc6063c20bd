"""Fit small models on a size-limited sample. Scoring always covers every row."""

import pickle
from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    isnotnull,
    lit,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.llm.batches import Columns, byte_lengths, map_batches
from tillwise.llm.corpus import select_keyed_texts
from tillwise.operators.sampling import sample_by_hash

Model = TypeVar("Model")

# Maps weights to a (loss, gradient) pair.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 8
_MIN_STEP_SIZE = 1e-10
_CONVERGENCE_TOLERANCE = 1e-6


class SampleLimit(NamedTuple):
    """Maximum row count and total text bytes of a training sample."""

    rows: int
    text_bytes: int


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, max_ids: int
) -> DataFrame:
    """Return the ``text`` and boolean ``label`` of up to ``max_ids`` labelled document ids.

    Null labels are ignored, and an id with several labels takes the maximum. ``max_ids`` bounds the
    broadcast size, and the join does not shuffle any text.
    """
    valid_labels = labels.where(isnotnull("doc_id") & isnotnull(label))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max(label).cast("int") > 0).alias("label")
    )
    sampled_labels = broadcast(sample_by_hash(doc_labels, max_ids))
    return (
        select_keyed_texts(documents)
        .join(sampled_labels, "doc_id")
        .select("text", "label")
    )


def fit_on_sample(
    df: DataFrame, limit: SampleLimit, fit: Callable[[pa.Table], Model]
) -> Model:
    """Fit a model in a single task on an already small DataFrame, using whole texts up to ``limit``.

    Only the fitted model is collected to the driver.
    """
    schema = to_arrow_schema(df.schema)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sample_batches = []
        remaining_bytes = limit.text_bytes
        for batch in batches:
            cumulative_bytes = np.cumsum(byte_lengths(batch["text"]))
            if n_rows := np.searchsorted(cumulative_bytes, remaining_bytes, "right"):
                sample_batches.append(batch[:n_rows].cast(schema))
            remaining_bytes -= cumulative_bytes[-1]
        yield {
            "model": [pickle.dumps(fit(pa.Table.from_batches(sample_batches, schema)))]
        }

    eligible_df = df.where(coalesce(octet_length("text"), lit(0)) <= limit.text_bytes)
    sample_df = eligible_df.orderBy(xxhash64(*df.columns)).limit(limit.rows).coalesce(1)
    model_rows = map_batches(sample_df, fit_partition, "model binary").collect()
    return (
        pickle.loads(model_rows[0].model) if model_rows else fit(schema.empty_table())
    )


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the descent direction with the L-BFGS two-loop recursion."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction


def minimise(
    objective: Objective, weights: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run L-BFGS with backtracking line search until convergence or ``max_iterations``."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(weights)
    for _ in range(max_iterations):
        if not gradient.any():
            break
        step = _descent_direction(gradient, history)
        while not (trial := objective(weights + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
            if np.abs(step).max() < _MIN_STEP_SIZE:
                return weights
        if step @ (grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
        improvement = loss - trial[0]
        weights, (loss, gradient) = weights + step, trial
        if improvement <= _CONVERGENCE_TOLERANCE * abs(loss):
            break
    return weights
