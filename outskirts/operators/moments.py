"""Compute means, variances and correlations of all features in a single pass.

Each task reduces its rows to a d x d partial aggregate with one matrix product per batch. Partials are merged
with the pairwise update of Chan, Golub and LeVeque (1979). This is numerically stable for large offsets, and
stored moments can be updated incrementally with new rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from outskirts.functions.columns import FEATURES, to_matrix

# Above either limit (count or total size), partial aggregates are merged on the executors before being collected.
MAX_FETCHED = 256
_MAX_FETCHED_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Moments:
    n: int
    mean: np.ndarray
    minimum: np.ndarray
    maximum: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Moments:
        return cls(
            0,
            np.zeros(width),
            np.full(width, np.inf),
            np.full(width, -np.inf),
            np.zeros((width, width)),
        )

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        if not len(matrix):
            return cls.empty(matrix.shape[1])
        centred = matrix - matrix[0]
        shift = centred.mean(0)
        centred -= shift
        return cls(
            len(matrix),
            matrix[0] + shift,
            matrix.min(0),
            matrix.max(0),
            centred.T @ centred,
        )

    def merge(self, other: Moments) -> Moments:
        if not self.n or not other.n:
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            np.minimum(self.minimum, other.minimum),
            np.maximum(self.maximum, other.maximum),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n),
        )

    def select(self, indices: Sequence[int]) -> Moments:
        idx = np.asarray(indices, int)
        return Moments(
            self.n,
            self.mean[idx],
            self.minimum[idx],
            self.maximum[idx],
            self.scatter[np.ix_(idx, idx)],
        )

    def pack(self) -> np.ndarray:
        return np.concatenate(
            [[self.n], self.mean, self.minimum, self.maximum, self.scatter.reshape(-1)]
        )

    def as_column(self) -> pa.ListArray:
        """Return the packed moments as a single-row Arrow column."""
        return pa.array([self.pack()], pa.list_(pa.float64()))

    @classmethod
    def unpack(cls, packed: Sequence[float], width: int) -> Moments:
        stats = np.array(packed[1:], float).reshape(width + 3, width)
        return cls(int(packed[0]), *stats[:3], stats[3:])

    @property
    def varies(self) -> np.ndarray:
        return self.minimum < self.maximum

    @property
    def variance(self) -> np.ndarray:
        """The sample variance; NaN with fewer than two rows."""
        return np.diag(self.scatter) / (self.n - 1 if self.n > 1 else np.nan)

    @property
    def scale(self) -> np.ndarray:
        """The population standard deviation, with 0 replaced by 1 to avoid division by zero."""
        std = np.sqrt(np.diag(self.scatter) / max(self.n, 1))
        return np.where(std > 0, std, 1.0)

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix; NaN where either feature is constant."""
        norm = np.sqrt(np.diag(self.scatter))
        norm = np.where(norm > 0, norm, np.nan)
        return np.clip(self.scatter / norm / norm[:, None], -1, 1)


def merge_moments(partials: Iterable[Moments], width: int) -> Moments:
    return reduce(Moments.merge, partials, Moments.empty(width))


def compute_batch_moments(batches: Iterable[pa.RecordBatch], width: int) -> Moments:
    return merge_moments(
        (Moments.of(to_matrix(batch[FEATURES], width)) for batch in batches), width
    )


def merge_partial_moments(partials: pa.Table, width: int) -> Moments:
    """Merge packed ``moments`` in ``part`` order so that floating-point results are reproducible."""
    packed = partials.sort_by("part")["moments"]
    return merge_moments(
        (Moments.unpack(partial.values.to_numpy(), width) for partial in packed), width
    )


def compute_feature_moments(df: DataFrame, width: int) -> Moments:
    """Compute the moments of the ``features`` column, which must hold arrays of ``width`` doubles with no nulls."""
    if not width:
        return replace(Moments.empty(0), n=df.count())

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"moments": compute_batch_moments(batches, width).as_column()}
        )

    def merge_group(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "part": group["share"][:1],
                "moments": merge_partial_moments(group, width).as_column(),
            }
        )

    partials_df = df.select(FEATURES).mapInArrow(
        aggregate_partition, "moments array<double>"
    )
    partials_df = partials_df.withColumn("part", spark_partition_id())
    n_partials = partials_df.rdd.getNumPartitions()
    fan_in = max(2, min(MAX_FETCHED, _MAX_FETCHED_BYTES // (8 * width * width)))
    while n_partials > fan_in:
        n_partials = -(-n_partials // fan_in)
        grouped = partials_df.withColumn("share", col("part") % n_partials).groupBy(
            "share"
        )
        partials_df = grouped.applyInArrow(
            merge_group, "part int, moments array<double>"
        )
    return merge_partial_moments(partials_df.toArrow(), width)
