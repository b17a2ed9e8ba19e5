"""Hamming similarity join on 64-bit fingerprints, using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into m parts and assign each a threshold of at least -1, so that the thresholds sum to
distance - m + 1. Any two fingerprints within the distance are then within the threshold in at least one part.
Every such allocation finds all matches, so each fingerprint uses the one with the lowest estimated cost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from outskirts.llm.components import EDGE_SCHEMA, build_star_edges, union_roots
from outskirts.llm.rows import LOOKUP_ROW_BYTES, broadcast, sum_vectors
from outskirts.operators.partitioning import join_lookup
from outskirts.storage import materialize

N_BITS = 64
# Buckets are hashed into cells of about this many members or probes. A skewed cell with more than twice as many
# is split into a grid of tiles, which bounds the number of pairs a task compares at a time.
CELL_ROWS = 1024
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 30
_SLICE_BITS = 16
_PAIRS_PER_BATCH = 1_000_000


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connected components as all pairs within ``max_distance`` bits.

    The input must be materialized, with a unique ``fingerprint`` per row. Each task returns a spanning forest of
    its verified pairs, so the output for a dense cluster is linear in its size.
    """
    if not 0 <= max_distance < N_BITS:
        raise ValueError(f"max_distance must lie between 0 and {N_BITS - 1}")
    fingerprints = fingerprints.select("fingerprint")
    n_rows = fingerprints.count()
    plan = broadcast(fingerprints, ProbePlan.fit(fingerprints, n_rows, max_distance))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from plan.value.postings(batch["fingerprint"].to_numpy())

    def verify_tile(tile: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_verify_candidates(tile, max_distance)])

    n_parts = len(plan.value.parts)
    n_cells = max(
        1,
        math.ceil(
            n_rows
            * max(n_parts, _count_uniform_probes(n_parts, max_distance))
            / CELL_ROWS
        ),
    )
    postings = fingerprints.mapInArrow(
        emit_postings, "bucket bigint, fingerprint bigint, is_probe boolean"
    )
    tiles = _assign_tiles(
        postings.withColumn("cell", pmod(xxhash64("bucket"), lit(n_cells)))
    )
    return tiles.groupBy("cell", "tile").applyInArrow(verify_tile, EDGE_SCHEMA)


@dataclass(frozen=True)
class ProbePlan:
    """The bit positions of each part, and the statistics used to estimate a probe's candidate count.

    ``shares[part][slice][d, v]`` is the fraction of all fingerprints whose value in that slice of up to 16 bits
    differs from v in exactly d bits. Slices within a part are assumed to be independent.
    """

    parts: list[list[int]]
    shares: list[list[np.ndarray]]
    n_rows: int
    max_distance: int

    @classmethod
    def fit(cls, fingerprints: DataFrame, n_rows: int, max_distance: int) -> ProbePlan:
        def count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for batch in batches:
                bits = unpack_bits(batch["fingerprint"].to_numpy()).astype(float)
                yield (bits.T @ bits).ravel()

        cooccurrence = sum_vectors(fingerprints, N_BITS**2, count_bit_pairs).reshape(
            N_BITS, N_BITS
        ) / max(n_rows, 1)
        parts = partition_correlated_bits(
            cooccurrence, part_count(n_rows, max_distance)
        )
        slices = [positions for part in parts for positions in _split_into_slices(part)]

        def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for batch in batches:
                bits = unpack_bits(batch["fingerprint"].to_numpy())
                yield np.concatenate(
                    [
                        np.bincount(_value(bits, bit_idx), minlength=2**_SLICE_BITS)
                        for bit_idx in slices
                    ]
                )

        counts = iter(
            sum_vectors(fingerprints, len(slices) << _SLICE_BITS, count_values).reshape(
                len(slices), -1
            )
        )
        shares = [
            [
                _sum_shares_by_distance(
                    next(counts) / max(n_rows, 1), len(bit_idx), max_distance
                )
                for bit_idx in _split_into_slices(part)
            ]
            for part in parts
        ]
        return cls(parts, shares, n_rows, max_distance)

    def postings(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's postings: one member per part, and one probe per bucket within its thresholds."""
        bits = unpack_bits(fingerprints)
        thresholds = allocate_thresholds(
            np.stack([self._costs(bits, part) for part in range(len(self.parts))])
        )
        for part, positions in enumerate(self.parts):
            buckets = part << 32 | _value(bits, positions)
            yield _build_postings(buckets, fingerprints, is_probe=False)
            for n_flipped in range(thresholds[part].max(initial=-1) + 1):
                flip_masks = np.array(
                    [
                        sum(1 << bit for bit in bit_idx)
                        for bit_idx in combinations(range(len(positions)), n_flipped)
                    ]
                )
                probe_rows = np.flatnonzero(thresholds[part] >= n_flipped)
                for rows in np.array_split(
                    probe_rows,
                    1 + len(probe_rows) * len(flip_masks) // _PAIRS_PER_BATCH,
                ):
                    probe_buckets = (
                        buckets[rows, None] ^ flip_masks.astype(np.int64)
                    ).ravel()
                    yield _build_postings(
                        probe_buckets,
                        fingerprints[rows].repeat(len(flip_masks)),
                        is_probe=True,
                    )

    def _costs(self, bits: np.ndarray, part: int) -> np.ndarray:
        """Estimate the candidate count plus probe cost for each threshold (starting at -1) and fingerprint."""
        n_distances = self.max_distance + 1
        positions = self.parts[part]
        candidates = np.zeros((n_distances, len(bits)))
        candidates[0] = self.n_rows
        for bit_idx, shares in zip(_split_into_slices(positions), self.shares[part]):
            selectivity = shares[:, _value(bits, bit_idx)]
            candidates = np.stack(
                [
                    (candidates[: d + 1] * selectivity[d::-1]).sum(0)
                    for d in range(n_distances)
                ]
            )
        probes = np.array(
            [float(math.comb(len(positions), d)) for d in range(n_distances)]
        )
        return np.vstack(
            [
                np.zeros(len(bits)),
                np.cumsum(candidates + PROBE_COST * probes[:, None], axis=0),
            ]
        )


def part_count(n_rows: int, max_distance: int) -> int:
    """Return the lowest-cost part count for uniformly distributed fingerprints. More rows favour fewer, wider parts."""

    def estimate_cost(n_parts: int) -> float:
        n_probes = _count_uniform_probes(n_parts, max_distance)
        return PROBE_COST * (n_parts + n_probes) + n_probes * n_rows / 2 ** (
            N_BITS // n_parts
        )

    return min(range(2, max(max_distance, 1) + 2), key=estimate_cost)


def _count_uniform_probes(n_parts: int, max_distance: int) -> int:
    """Count the probes per fingerprint when thresholds are allocated round-robin."""
    return sum(
        math.comb(N_BITS // n_parts, step // n_parts)
        for step in range(max_distance + 1)
    )


def partition_correlated_bits(
    cooccurrence: np.ndarray, n_parts: int
) -> list[list[int]]:
    """Partition the bit positions into evenly sized parts, grouping correlated bits together.

    ``cooccurrence[i, j]`` is the fraction of rows with both bits i and j set. The grouping concentrates skew in
    a few parts, so fingerprints with a frequent value in those parts can skip probing them.
    """
    means = np.diag(cooccurrence)
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    abs_correlation = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    np.fill_diagonal(abs_correlation, 0)
    unassigned, parts = list(range(N_BITS)), []
    for n_remaining in range(n_parts, 0, -1):
        width = len(unassigned) // n_remaining
        part = [
            unassigned.pop(
                int(abs_correlation[np.ix_(unassigned, unassigned)].max(1).argmax())
            )
        ]
        while len(part) < width:
            part.append(
                unassigned.pop(
                    int(abs_correlation[np.ix_(unassigned, part)].sum(1).argmax())
                )
            )
        parts.append(part)
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost valid thresholds, indexed by [part, fingerprint].

    ``costs`` is indexed by [part, threshold + 1, fingerprint]. A threshold of t uses t + 1 units from a budget of
    distance + 1. Dynamic programming over the parts finds the minimum cost for each number of allocated units.
    """
    n_parts, n_totals, n_rows = costs.shape
    min_costs, backpointers = costs[0], []
    for part_costs in costs[1:]:
        options = [
            min_costs[total::-1] + part_costs[: total + 1] for total in range(n_totals)
        ]
        min_costs = np.stack([option.min(0) for option in options])
        backpointers.append(np.stack([option.argmin(0) for option in options]))
    units = np.zeros((n_parts, n_rows), int)
    units[0] = n_totals - 1
    for part in range(n_parts - 1, 0, -1):
        units[part] = backpointers[part - 1][units[0], np.arange(n_rows)]
        units[0] -= units[part]
    return units - 1


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, N_BITS)


def _value(bits: np.ndarray, positions: list[int]) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _split_into_slices(part: list[int]) -> list[list[int]]:
    return [
        part[start : start + _SLICE_BITS] for start in range(0, len(part), _SLICE_BITS)
    ]


def _sum_shares_by_distance(
    shares: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    """For each distance and value, sum the shares of all values at exactly that Hamming distance."""
    all_values = np.arange(2**width)
    sums = np.zeros((max_distance + 1, 2**width), np.float32)
    sums[0] = shares[: 2**width]
    for bit in range(width):
        sums[1:] += sums[:-1, all_values ^ 1 << bit]
    return sums


def _build_postings(
    buckets: np.ndarray, fingerprints: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    probe_flags = np.full(len(buckets), is_probe)
    return pa.record_batch(
        {"bucket": buckets, "fingerprint": fingerprints, "is_probe": probe_flags}
    )


def _assign_tiles(postings: DataFrame) -> DataFrame:
    """Add a ``tile`` column. In skewed cells, replicate members across a grid row and probes across a grid column."""
    grid_sizes = postings.groupBy("cell").agg(
        expr("count(*) AS n_rows"),
        expr(f"greatest(ceil(count_if(NOT is_probe) / {2 * CELL_ROWS}), 1) AS height"),
        expr(f"greatest(ceil(count_if(is_probe) / {2 * CELL_ROWS}), 1) AS width"),
    )
    skewed_cells = materialize(
        grid_sizes.filter("height * width > 1").hint("rebalance")
    )
    joined = join_lookup(
        postings,
        skewed_cells,
        "cell",
        skewed_cells.count() * LOOKUP_ROW_BYTES,
        skewed_cells,
    )
    row_sql = "pmod(xxhash64(fingerprint), height)"
    column_sql = "pmod(xxhash64(fingerprint), width)"
    tiles_sql = f"""CASE WHEN width IS NULL THEN array(0L)
        WHEN is_probe THEN sequence({column_sql}, height * width - 1, width)
        ELSE sequence({row_sql} * width, {row_sql} * width + width - 1)
    END"""
    return joined.selectExpr(*postings.columns, f"explode({tiles_sql}) AS tile")


def _verify_candidates(tile: pa.Table, max_distance: int) -> pa.RecordBatch:
    """Return edges connecting the tile's candidate pairs that are within ``max_distance`` bits.

    Each probe is compared only with smaller members of its bucket; larger members find it through their own probes.
    """
    tile = tile.sort_by(
        [
            ("bucket", "ascending"),
            ("fingerprint", "ascending"),
            ("is_probe", "descending"),
        ]
    )
    buckets = tile["bucket"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    nodes, node_idx = np.unique(tile["fingerprint"].to_numpy(), return_inverse=True)
    probes = node_idx[is_probe]
    members = node_idx[~is_probe]
    bucket_starts = np.searchsorted(buckets[~is_probe], buckets[is_probe])
    counts = np.cumsum(~is_probe)[is_probe] - bucket_starts

    roots = np.arange(len(nodes))
    unsigned = nodes.view(np.uint64)
    batch_size = max(1, _PAIRS_PER_BATCH // counts.max(initial=1))
    for start in range(0, len(probes), batch_size):
        batch = slice(start, start + batch_size)
        left = probes[batch].repeat(counts[batch])
        pair_offsets = np.cumsum(counts[batch]) - counts[batch]
        right = members[
            np.arange(len(left))
            + (bucket_starts[batch] - pair_offsets).repeat(counts[batch])
        ]
        is_match = np.bitwise_count(unsigned[left] ^ unsigned[right]) <= max_distance
        roots = union_roots(roots, left[is_match], right[is_match])
    return build_star_edges(nodes, roots)
