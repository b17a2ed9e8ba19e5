"""Resample sources to target mixture weights using entropy balancing.

Among the per-document sampling rates that meet each source's target word count, those with the lowest relative
entropy to a uniform rate of 1 are ``min(max_copies, exp(tilt * size))``, with one exponential tilt per source. The
tilts minimise the convex dual, whose gradient is each source's word surplus and whose Hessian is diagonal. Each
Newton step is one aggregation. Per-source state stays in DataFrames, so this scales to millions of sources.

Long documents contribute most to a source's word count, so their rates change most: they are the first to be dropped
when downsampling and the first to be repeated when upsampling.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    isnull,
    lit,
    regexp_count,
)

from outskirts.functions.columns import double
from outskirts.llm.rows import (
    LOOKUP_ROW_BYTES,
    WORD,
    join_decisions,
    restore_columns,
    row_key,
)
from outskirts.operators.partitioning import TASK_BYTES, join_lookup, with_prefix_sums
from outskirts.storage import discard, materialize

# Each source's rates are rounded in chunks of about this many documents, each targeting its own expected word count.
CHUNK_ROWS = 1024
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("is_null", isnull("source"))
    ranked = with_prefix_sums(
        sources, ["is_null", "source"], {"place": "1"}, n_rows=sources.count()
    )
    return ranked.select(
        "source",
        get(lit(list(cycle)), (col("place") % len(cycle)).cast("int")).alias("weight"),
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A total of ``budget`` times the corpus word count is allocated in proportion to the ``weight`` of each ``source``
    in ``weights``. Targets are capped at ``max_copies`` times the source size, and the excess is redistributed. Null
    is treated as a regular source. Sources without a weight and documents without words get no copies, and duplicate
    rows all get the same number. Ties in size are broken by hash, so the result is deterministic. Texts are never
    truncated, other columns are ignored, and empty input produces empty output.

    Returns one row per document: ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target``, ``rate``, ``copies``, and the join ``key`` used by ``apply_mix``.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "budget must not be negative, and max_copies must be at least 1"
        )
    word_count = coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("bigint")
    doc_sizes = docs.select(
        row_key("source", "text").alias("key"), "source", word_count.alias("size")
    )
    distinct_docs = materialize(
        doc_sizes.groupBy("key", "source", "size").agg(count("*").alias("n_rows"))
    )
    size_counts = materialize(
        distinct_docs.groupBy("source", "size").agg(F.sum("n_rows").alias("n_docs"))
    )
    sources = _source_stats(size_counts, weights)
    n_bytes = (
        sources.selectExpr(
            f"sum(coalesce(octet_length(source), 0) + {LOOKUP_ROW_BYTES})"
        ).first()[0]
        or 0
    )

    tilts = _solve_tilts(
        size_counts, _allocate_budget(sources, budget, max_copies), n_bytes, max_copies
    )
    lookup = tilts.selectExpr(
        "source",
        "source_size",
        "target",
        "tilt",
        f"ceil(n_rows / {CHUNK_ROWS}) AS n_chunks",
    )
    with_rates = join_lookup(
        distinct_docs, lookup, "source", n_bytes, sources
    ).withColumn("rate", expr(_sampling_rate(max_copies)))
    exploded = _assign_copies(with_rates).withColumn(
        "row", explode(expr("sequence(1, n_rows)"))
    )
    return exploded.select(
        "key.doc_id", "source", "size", "source_size", "target", "rate", "copies", "key"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its number of copies in ``plan``. Copies keep their ``doc_id``."""
    decisions = materialize(
        plan.filter("copies > 0")
        .groupBy("key", "copies")
        .agg(count("*").alias("n_rows"))
    )
    joined = join_decisions(docs, row_key("source", "text"), decisions)
    return restore_columns(
        joined.withColumn("copy", explode(expr("sequence(1, copies)"))), docs
    )


def _source_stats(size_counts: DataFrame, weights: DataFrame) -> DataFrame:
    sources = size_counts.groupBy("source").agg(
        expr("sum(n_docs) AS n_rows"),
        expr("sum(n_docs * size) AS source_size"),
        expr("coalesce(min(nullif(size, 0)), 1) AS shortest"),
        expr("greatest(max(size), 1) AS longest"),
    )
    source_weights = weights.groupBy(col("source").alias("named")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted = sources.join(source_weights, expr("source <=> named"), "left").drop(
        "named"
    )
    return materialize(weighted.withColumn("weight", expr("greatest(weight, 0D)")))


def _allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Set targets by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    level, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = f"weight * {double(level)} < {max_copies} * source_size"
        n_uncapped, remaining_budget, uncapped_weight = sources.selectExpr(
            f"count_if({is_uncapped})",
            f"{double(budget)} * sum(source_size) - sum(if({is_uncapped}, 0, {max_copies} * source_size))",
            f"sum(if({is_uncapped}, weight, 0))",
        ).first()
        if n_uncapped == prev_n_uncapped or not uncapped_weight:
            return sources.withColumn(
                "target",
                expr(f"least(weight * {double(level)}, {max_copies} * source_size)"),
            )
        level = max(level, remaining_budget / uncapped_weight)
        prev_n_uncapped = n_uncapped


def _sampling_rate(max_copies: int) -> str:
    return f"if(size = 0, 0D, least(exp(tilt * size), {max_copies}))"


def _solve_tilts(
    size_counts: DataFrame, sources: DataFrame, n_bytes: int, max_copies: int
) -> DataFrame:
    """Solve for each source's tilt by Newton's method on its log word count, bisecting if a step leaves the bracket."""
    source_cols = ["source", "source_size", "n_rows", "target"]
    # A source whose target is zero or at the cap starts with every rate already at its limit.
    log_ratio = f"""CASE WHEN target = 0 THEN -1000 WHEN target >= {max_copies} * source_size THEN 1000 * longest
                    ELSE ln(target / source_size) END"""
    state = sources.withColumn("log_ratio", expr(log_ratio)).selectExpr(
        *source_cols,
        "log_ratio / greatest(source_size / n_rows, shortest) AS tilt",
        "least(log_ratio / shortest, log_ratio / longest) AS low",
        "greatest(log_ratio / shortest, log_ratio / longest) AS high",
    )
    state = state.withColumn("tilt", expr("if(target = 0, low, tilt)"))
    for _ in range(_MAX_ITERATIONS):
        with_rates = join_lookup(
            size_counts, state, "source", n_bytes, sources
        ).withColumn("rate", expr(_sampling_rate(max_copies)))
        # Decimal sums are independent of row order, which keeps the iterations deterministic.
        sums = with_rates.groupBy(*source_cols, "tilt", "low", "high").agg(
            expr("double(sum(cast(rate * size * n_docs AS decimal(38, 9)))) AS words"),
            expr(
                f"double(sum(cast(if(rate < {max_copies}, rate * size * size * n_docs, 0) AS decimal(38, 9)))) AS slope"
            ),
        )
        evaluated = sums.selectExpr(
            *source_cols,
            "tilt",
            "if(words < target, tilt, low) AS low",
            "if(words > target, tilt, high) AS high",
            f"abs(words - target) <= 0.01 + {_TOLERANCE} * target AS is_met",
            "tilt + ln(try_divide(target, words)) * try_divide(words, slope) AS newton",
        )
        next_tilt = "CASE WHEN is_met THEN tilt WHEN newton > low AND newton < high THEN newton ELSE (low + high) / 2 END"
        prev_state = state
        state = materialize(
            evaluated.withColumn("tilt", expr(next_tilt)).coalesce(
                1 + n_bytes // TASK_BYTES
            )
        )
        discard(prev_state)
        if state.filter("NOT is_met").isEmpty():
            return state
    raise ArithmeticError(f"the mix's rates did not settle in {_MAX_ITERATIONS} steps")


def _assign_copies(with_rates: DataFrame) -> DataFrame:
    def round_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by([("size", "descending"), ("draw", "ascending")])
        word_counts = chunk["size"].to_numpy() * chunk["n_rows"].to_numpy()
        copies = round_rates(
            chunk["rate"].to_numpy(), word_counts, chunk["draw"].to_numpy()
        )
        return chunk.append_column("copies", pa.array(copies))

    chunks = with_rates.selectExpr(
        "*",
        "pmod(xxhash64(key), n_chunks) AS chunk",
        "shiftrightunsigned(xxhash64(key, 1), 11) / pow(2, 53) AS draw",
    )
    schema = chunks.withColumn("copies", lit(0)).schema.toNullable()
    return chunks.groupBy("source", "chunk").applyInArrow(round_chunk, schema)


def round_rates(
    rates: np.ndarray, word_counts: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Round each rate up or down, keeping the total word count as close as possible to its expected value.

    Documents are rounded longest first using their uniform draws, and the rounding error carries over to shorter
    ones. A draw is overridden when the remaining documents could not compensate for the error.
    """
    copies = np.floor(rates).astype(np.int32)
    expected = (rates - copies) * word_counts
    fractional_rows = [
        row
        for row in np.argsort(-word_counts, kind="stable").tolist()
        if expected[row] > 0
    ]
    deficit = remaining_expected = float(expected.sum())
    remaining_words = int(word_counts[fractional_rows].sum())
    for row in fractional_rows:
        size = int(word_counts[row])
        remaining_words -= size
        remaining_expected -= expected[row]
        round_up_surplus = size - deficit
        round_down_shortfall = deficit - remaining_words
        if max(round_up_surplus, round_down_shortfall) > 0:
            should_round_up = round_up_surplus < round_down_shortfall
        else:
            should_round_up = deficit - remaining_expected > draws[row] * size
        if should_round_up:
            copies[row] += 1
            deficit -= size
    return copies
