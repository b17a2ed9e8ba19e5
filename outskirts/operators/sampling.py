"""Hash-based random sampling that is independent of row order and partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr

from outskirts.functions.columns import FEATURES, double
from outskirts.operators import partitioning
from outskirts.storage import materialize

# Expected number of sampled duplicates for a hash with just enough copies to qualify.
# The probability of sampling fewer than two, and so missing the hash, is about 1 in 20 million.
_VOICES = 20
_HASH_BYTES = 32


def oversample_size(n_required: int) -> float:
    """Return the Bernoulli sample size to target to get at least ``n_required`` rows, with an eight-sigma margin."""
    return n_required + 8 * math.sqrt(n_required) + 64


def uniform(*exprs: str) -> str:
    """Build a SQL expression that hashes ``exprs`` to a deterministic uniform value in [0, 1)."""
    return f"(shiftrightunsigned(xxhash64({', '.join(exprs)}), 11) / {double(2**53)})"


def draw_pools(
    df: DataFrame, n_rows: int, rate: float, seeds: Sequence[int], key: str | None
) -> DataFrame:
    """Draw one independent sample per seed, using shared scans. ``rate`` is a fixed sample size divided by ``n_rows``.

    Returns ``pool_no``, ``identity`` (the key, or a hash of the features), ``features``, ``n_copies``
    and ``n_untried``. Without a key, duplicate rows are indistinguishable and would all be included or excluded
    together. Instead, their hash determines how many are skipped before the first is sampled: a row is returned
    once if ``n_copies`` exceeds that number, and ``n_untried`` counts the remaining copies that may still be sampled.
    """
    pools_expr = f"posexplode(array({', '.join(f'{seed}L' for seed in seeds)})) AS (pool_no, seed)"
    draw = uniform("identity", "seed")
    if key is not None:
        sampled_df = df.select(
            col(key).alias("identity"), FEATURES, expr(pools_expr)
        ).filter(f"{draw} < {double(rate)}")
        return sampled_df.selectExpr(
            "pool_no", "identity", FEATURES, "1L AS n_copies", "0L AS n_untried"
        )

    hashed_df = df.selectExpr(f"xxhash64({FEATURES}) AS identity", FEATURES)
    candidates_df = _find_candidate_hashes(hashed_df, rate, seeds)
    n_candidates = n_rows
    if n_candidates * _HASH_BYTES > partitioning.BROADCAST_BYTES:
        candidates_df = materialize(candidates_df)
        n_candidates = candidates_df.count()
    if n_candidates * _HASH_BYTES <= partitioning.BROADCAST_BYTES:
        candidates_df = broadcast(candidates_df)
    n_untried_expr = f"n_copies - {_copies_needed(draw, rate)} AS n_untried"
    return (
        hashed_df.join(candidates_df, "identity", "left_semi")
        .groupBy("identity", FEATURES)
        .agg(count("*").alias("n_copies"))
        .selectExpr("*", pools_expr)
        .selectExpr("pool_no", "identity", FEATURES, "n_copies", n_untried_expr)
        .filter("n_untried >= 0")
    )


def _copies_needed(draw: str, rate: float) -> str:
    """Build a SQL expression for the minimum number of copies a row needs for one to be sampled."""
    return (
        "1L"
        if rate == 1
        else f"(floor(log1p(-{draw}) / {double(math.log1p(-rate))}) + 1)"
    )


def _find_candidate_hashes(
    hashed_df: DataFrame, rate: float, seeds: Sequence[int]
) -> DataFrame:
    """Find the hashes that may have enough copies to be sampled, without counting every hash.

    Rows are subsampled in inverse proportion to the copies they need, at a rate just high enough that a qualifying
    hash still appears at least twice. The number of shuffled hashes therefore grows logarithmically with table size.
    """
    min_draw = (
        f"least({', '.join(uniform('identity', f'{seed}L') for seed in seeds)}, 1D)"
    )
    # A nondeterministic column blocks predicate pushdown. With rand() in the filter itself, Spark would push the
    # filter to the scan and re-encode and rehash every row per seed, generating code too large for the JVM to compile.
    return (
        hashed_df.selectExpr(
            "identity",
            f"{_copies_needed(min_draw, rate)} AS n_needed",
            "rand(0) AS coin",
        )
        .filter(f"coin * n_needed < {_VOICES}")
        .groupBy("identity", "n_needed")
        .count()
        .filter(f"count >= if(n_needed <= {_VOICES}, n_needed, 2)")
        .select("identity")
    )
