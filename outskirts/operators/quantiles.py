"""Exact and approximate quantiles for tables of any size.

Spark's exact ``percentile`` collects every distinct value in one task. The functions here return the same
linearly interpolated result with bounded memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from outskirts.functions.columns import double_array, number
from outskirts.operators.partitioning import with_prefix_sums

MEDIAN = Fraction(1, 2)
# Approximate limit on the values collected to the driver per pass, shared across all searches.
VALUES_PER_PASS = 4_000_000
MIN_SAMPLE = 5_000


def interpolate(lower: float, upper: float, position: Fraction) -> float:
    """Linearly interpolate between adjacent values at a fractional position, with correct rounding."""
    if lower == upper:
        return float(lower)
    return float(Fraction(lower) + (Fraction(upper) - Fraction(lower)) * (position % 1))


def local_quantile(values: np.ndarray, share: Fraction) -> float:
    """Compute a quantile of an in-memory array."""
    position = share * (len(values) - 1)
    ranks = [math.floor(position), math.ceil(position)]
    return interpolate(*np.partition(values, ranks)[ranks], position)


@dataclass
class _QuantileSearch:
    """Search state for one quantile: a candidate interval and the estimated number of values inside it."""

    value: str
    share: Fraction
    n_inside: float
    low: float = -math.inf
    high: float = math.inf
    by_rank: dict[int, float] = field(default_factory=dict)
    done: bool = False
    result: float | None = None

    def advance(
        self, n: int, values: np.ndarray, counts: np.ndarray, is_sampled: bool
    ) -> None:
        """Update the search from an ascending histogram of ``n`` values. Values inside the interval may be sampled."""
        position = self.share * (n - 1)
        ranks = (math.floor(position), math.ceil(position)) if n else ()
        inside = (self.low < values) & (values < self.high)
        n_inside = n - counts[~inside].sum()
        start_rank = counts[values <= self.low].sum()
        n_sampled = counts[inside].sum()
        cumulative_counts = np.cumsum(counts) + (values >= self.high) * (
            n_inside - n_sampled
        )

        for rank in ranks:
            if rank in self.by_rank:
                continue
            if is_sampled and start_rank <= rank < start_rank + n_inside:
                self.close_in(
                    np.repeat(values[inside], counts[inside]),
                    (rank - start_rank) / n_inside,
                    n_inside,
                )
                return
            bin_index = np.searchsorted(cumulative_counts, rank, "right")
            if not self.low <= values[bin_index] <= self.high:
                self.low, self.high = (
                    (-math.inf, self.low)
                    if values[bin_index] < self.low
                    else (self.high, math.inf)
                )
                self.n_inside = counts[bin_index]
                return
            self.by_rank[rank] = values[bin_index]
        self.done, self.result = True, (
            interpolate(*map(self.by_rank.get, ranks), position) if n else None
        )

    def close_in(self, sample: np.ndarray, share: float, n_inside: int) -> None:
        """Narrow the interval to five standard deviations around the rank's expected position in the sample."""
        centre = share * len(sample)
        margin = 2.5 * math.sqrt(len(sample)) + 1
        low_index = math.floor(centre - margin)
        high_index = math.ceil(centre + margin)
        self.low = sample[low_index] if low_index >= 0 else self.low
        self.high = sample[high_index] if high_index < len(sample) else self.high
        self.n_inside = n_inside * min(
            1, (high_index - low_index) / max(len(sample), 1)
        )


def exact_quantiles(
    df: DataFrame, wanted: Sequence[tuple[str, Fraction]], n_rows: int
) -> list[float | None]:
    """Return the quantile for each (SQL expression, probability), ignoring null and NaN, or None if no values remain.

    Uses selection by sampling (Floyd and Rivest, 1975). A row sample gives an initial interval around each
    quantile. Each subsequent pass counts the values outside the interval and samples those inside, narrowing
    it until it can be collected in full. Counts are exact (``n_rows`` must be too), so randomness affects only the
    number of passes: two for millions of rows, and four to six for a trillion. The table is never sorted.
    """
    searches = [_QuantileSearch(expr, share, n_rows) for expr, share in wanted]
    for batch in batched(searches, VALUES_PER_PASS // (2 * MIN_SAMPLE)):
        _init_bounds_from_sample(df, batch, n_rows)
        seeds = count(1)
        while pending := [search for search in batch if not search.done]:
            rates = [
                _sampling_rate(search.n_inside, n_rows, len(pending))
                for search in pending
            ]
            for search, rate, (values, counts) in zip(
                pending, rates, _compute_histograms(df, pending, rates, next(seeds))
            ):
                is_valid = ~np.isnan(values)
                search.advance(
                    n_rows - int(counts[~is_valid].sum()),
                    values[is_valid],
                    counts[is_valid],
                    rate < 1,
                )
    return [search.result for search in searches]


def _sampling_rate(n_inside: float, n_rows: int, n_searches: int) -> float:
    sample_size = min(
        max(MIN_SAMPLE, 2 * n_rows ** (2 / 3)), VALUES_PER_PASS / 2 / n_searches
    )
    return 1.0 if n_inside <= 2 * sample_size else sample_size / n_inside


def _init_bounds_from_sample(
    df: DataFrame, searches: Sequence[_QuantileSearch], n_rows: int
) -> None:
    rate = _sampling_rate(n_rows, n_rows, len(searches))
    if rate < 1:
        sample_df = df.sample(rate, 0).selectExpr(
            *(f"{number(s.value)} AS x{k}" for k, s in enumerate(searches))
        )
        for search, column in zip(searches, sample_df.toArrow().columns):
            values = np.sort(column.drop_null().to_numpy())
            # Missing values fall outside every interval. Add 1 to allow for values too rare to appear in the sample.
            n_values = math.ceil(n_rows * (len(values) + 1) / (len(column) + 1))
            search.close_in(values, float(search.share), n_values)


def _compute_histograms(
    df: DataFrame, searches: list[_QuantileSearch], rates: list[float], seed: int
) -> Iterator[tuple]:
    """Yield ascending values and their counts for each search. Values outside the interval are binned at +/-inf."""
    low, high = (
        f"{double_array(bounds)}[search]"
        for bounds in zip(*((s.low, s.high) for s in searches))
    )
    bin_expr = "CASE WHEN x < low THEN double('-inf') WHEN x > high THEN double('inf') ELSE x END"
    bins = (
        df.selectExpr(
            f"posexplode(array({', '.join(number(s.value) for s in searches)})) AS (search, x)"
        )
        .selectExpr("search", "x", f"{low} AS low", f"{high} AS high")
        .filter(
            f"if(low < x AND x < high, rand({seed}) < {double_array(rates)}[search], true)"
        )
        .groupBy("search", F.expr(bin_expr))
        .count()
        .toArrow()
    )
    search_ids, values, counts = (column.to_numpy() for column in bins.columns)
    order = np.lexsort((values, search_ids))
    for indices in np.split(
        order, np.searchsorted(search_ids[order], np.arange(1, len(searches)))
    ):
        yield values[indices], counts[indices]


def group_quantiles(
    df: DataFrame, group: str, value: str, size: str, share: Fraction
) -> DataFrame:
    """Return one row per group with its ``size`` and exact ``quantile``, for groups of any size.

    Every row must have a non-null value, and the ``size`` column must contain its group's row count.
    """
    counts_df = df.groupBy(group, size, value).agg(F.count("*").alias("_n"))
    # Represent the position as an integer numerator to keep it exact.
    position_numerator = f"(cast({size} - 1 AS decimal(19, 0)) * {share.numerator})"
    rank = f"({position_numerator} DIV {share.denominator})"

    @arrow_udf("double")
    def interpolate_quantiles(
        lowers: pa.Array, uppers: pa.Array, sizes: pa.Array
    ) -> pa.Array:
        positions = (share * (n - 1) for n in sizes.to_pylist())
        return pa.array(
            list(map(interpolate, lowers.to_pylist(), uppers.to_pylist(), positions)),
            pa.float64(),
        )

    return (
        with_prefix_sums(counts_df, [value], {"_first": "_n"}, by=[group])
        .filter(f"_first <= {rank} + 1 AND {rank} < _first + _n")
        .groupBy(group, size)
        .agg(interpolate_quantiles(F.min(value), F.max(value), size).alias("quantile"))
    )


def approx_quantile(expr: str, share: Fraction, rank_error: float = 0.001) -> str:
    """Build a SQL aggregate for a single-pass approximate quantile with relative rank error below ``rank_error``."""
    return f"percentile_approx({expr}, {float(share)!r}D, {math.ceil(5 / rank_error)})"
