"""Sparse multinomial logistic regression, trained by follow-the-regularised-leader (FTRL).

The update is FTRL-Proximal (McMahan et al., 2013) with an elastic-net penalty. Shards of a bounded
sample are trained in parallel on the executors, and their weights are averaged.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from fleetlens.llm.arrays import runs
from fleetlens.llm.batches import (
    Columns,
    map_partitions,
    to_padded_matrix,
    columns_to_numpy,
)


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``features`` and ``values``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(
        cls, keys: np.ndarray, num_rows: int, feature_bits: int
    ) -> "SparseRows":
        """Build a count matrix from ``row << feature_bits | feature`` keys, sorted in place."""
        keys.sort()
        starts, counts = runs(keys)
        unique_keys = keys[starts]
        bounds = np.searchsorted(
            unique_keys, np.arange(num_rows, dtype=keys.dtype) << feature_bits
        )
        features = (unique_keys & (1 << feature_bits) - 1).astype(np.intp)
        return cls(
            np.append(bounds, len(unique_keys)), features, counts.astype(np.float32)
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Return the row sums of ``values``, which has one element per stored entry."""
        sums = np.zeros(len(self.bounds) - 1)
        non_empty = np.flatnonzero(np.diff(self.bounds))
        sums[non_empty] = np.add.reduceat(values, self.bounds[non_empty])
        return sums

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Broadcast one value per row to each of that row's stored entries."""
        return np.repeat(row_values, np.diff(self.bounds))

    def normalized(self, values: np.ndarray) -> "SparseRows":
        """Return a matrix with the same sparsity pattern and ``values`` L2-normalized per row."""
        norms = np.sqrt(self.totals(values * values)).astype(np.float32)
        return self._replace(values=values / self.spread(norms))

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Return logits by row and class, given ``weights`` of shape (classes, features)."""
        return np.stack(
            [self.totals(row[self.features] * self.values) for row in weights], axis=1
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exps = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exps / exps.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """An FTRL-Proximal trainer. Small datasets get extra epochs to reach ``min_steps``."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    texts_per_step: int = 16
    epochs: int = 3
    min_steps: int = 200
    shard_rows: int = 2000

    def _weights(self, z: np.ndarray, sum_sq_grad: np.ndarray) -> np.ndarray:
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(sum_sq_grad)) / self.alpha + self.l2
        )

    def _step(self, z, sum_sq_grad, rows: SparseRows, targets: np.ndarray) -> None:
        active, local_idx = np.unique(rows.features, return_inverse=True)
        old_sum = sum_sq_grad[:, active]
        weights = self._weights(z[:, active], old_sum)
        errors = softmax(rows._replace(features=local_idx).logits(weights)) - targets
        gradient = np.stack(
            [np.bincount(local_idx, rows.spread(e) * rows.values) for e in errors.T]
        )
        sum_sq_grad[:, active] = new_sum = old_sum + gradient**2
        z[:, active] += (
            gradient - (np.sqrt(new_sum) - np.sqrt(old_sum)) / self.alpha * weights
        )

    def train(
        self,
        batches: Iterator[tuple[pa.Array, np.ndarray]],
        featurize: Callable[[pa.Array], SparseRows],
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Train on batches of (texts, class probabilities); return weights by class and feature."""
        (z, sum_sq_grad), num_steps = np.zeros((2, *shape), np.float32), 0
        for texts, targets in batches:
            starts = range(0, len(texts), self.texts_per_step)
            slices = [slice(start, start + self.texts_per_step) for start in starts]
            minibatches = [(featurize(texts[s]), targets[s]) for s in slices]
            minibatches *= max(
                self.epochs, math.ceil((self.min_steps - num_steps) / len(minibatches))
            )
            for rows, minibatch_targets in minibatches:
                self._step(z, sum_sq_grad, rows, minibatch_targets)
            num_steps += len(minibatches)
        return self._weights(z, sum_sq_grad)

    def fit(
        self,
        examples: DataFrame,
        featurize: Callable[[pa.Array], SparseRows],
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Fit weights on a DataFrame of ``text`` and ``target`` (one probability per class)."""

        def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            batch_sizes = []

            def iter_batches() -> Iterator[tuple[pa.Array, np.ndarray]]:
                for batch in batches:
                    batch_sizes.append(len(batch))
                    yield batch["text"], to_padded_matrix(batch["target"])

            weights = self.train(iter_batches(), featurize, shape).ravel()
            nonzero = np.flatnonzero(weights)
            yield {
                "cell": nonzero,
                "weight": weights[nonzero] * (sum(batch_sizes) / max(count, 1)),
            }

        count = examples.count()
        num_shards = math.ceil(count / self.shard_rows) or 1
        row_hash = xxhash64(lit("training order"), "text", "target")
        sharded = examples.repartitionById(
            num_shards, pmod(row_hash, lit(num_shards)).cast("int")
        )
        shard_weights = map_partitions(
            sharded.sortWithinPartitions(row_hash, "text"),
            train_shard,
            "cell long, weight float",
        )
        return (
            sum_by_index(shard_weights, math.prod(shape))
            .reshape(shape)
            .astype(np.float32)
        )


def sum_by_index(df: DataFrame, size: int) -> np.ndarray:
    """Sum (index, value) rows by index and collect them into a dense array of length ``size``."""
    index_col, value_col = df.columns
    totals = np.zeros(size)
    for batch in (
        df.groupBy(index_col)
        .agg(F.sum(value_col).alias(value_col))
        .toArrow()
        .to_batches()
    ):
        indices, sums = columns_to_numpy(batch, index_col, value_col)
        totals[indices] = sums
    return totals
