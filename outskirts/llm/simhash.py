"""Near-duplicate detection and deduplication using SimHash fingerprints of word shingles."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr
from xxhash import xxh64_intdigest

from outskirts.llm.components import connected_components
from outskirts.llm.hamming import N_BITS, unpack_bits, find_hamming_edges
from outskirts.llm.rows import (
    join_decisions,
    join_salted_lookup,
    restore_columns,
    apply_text_udf,
    row_key,
)
from outskirts.storage import materialize

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of a text, setting each bit that is set in over half of its shingle hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle forms one shingle; a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(N_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLES_PER_BATCH]).sum(
            0, np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per document: ``doc_id``, ``fingerprint``, the group's smallest id as ``component_id``, its row
    count as ``component_size``, its smallest fingerprint as ``root``, and the document's ``key``. Texts with no words
    have fingerprint 0 and are linked normally. ``component_id`` is null if all ids in the group are null.
    Duplicate rows count as separate members. Texts are never truncated, other columns are ignored, and empty
    input produces an empty result.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprint_col = apply_text_udf(
        partial(fingerprint, shingle_words=shingle_words), "bigint"
    )
    fingerprinted = materialize(
        docs.select(row_key("text").alias("key"), fingerprint_col.alias("fingerprint"))
    )
    vertices = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("key.doc_id").alias("first_id"), count("*").alias("n_rows")
        )
    )
    roots = connected_components(find_hamming_edges(vertices, max_distance))

    with_roots = vertices.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    groups = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("n_rows").alias("n_rows")
    )
    groups = materialize(groups.filter("n_rows > 1"))
    members = join_salted_lookup(
        with_roots.select("fingerprint", "root"), groups, "root", groups
    )
    members = materialize(members.filter("n_rows IS NOT NULL"))
    return join_salted_lookup(
        fingerprinted, members, "fingerprint", vertices
    ).selectExpr(
        "key.doc_id",
        "fingerprint",
        "coalesce(component_id, key.doc_id) AS component_id",
        "coalesce(n_rows, 1) AS component_size",
        "coalesce(root, fingerprint) AS root",
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id with nulls last."""
    duplicates = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "component_size > 1"
    )
    key_counts = materialize(
        duplicates.groupBy("key", "root").agg(count("*").alias("n_rows"))
    )
    canonical = key_counts.groupBy("root").agg(
        expr("min_by(key, struct(isnull(key.doc_id), key)) AS key")
    )
    decisions = materialize(
        key_counts.drop("root").join(
            canonical.selectExpr("key", "true AS stays"), "key", "left"
        )
    )

    joined = join_decisions(docs, row_key("text"), decisions)
    deduplicated = joined.filter("n_rows IS NULL OR stays AND n_rows = 1")
    is_duplicated_canonical = "stays AND n_rows > 1"
    if not decisions.filter(is_duplicated_canonical).isEmpty():
        deduplicated = deduplicated.unionByName(
            joined.filter(is_duplicated_canonical).dropDuplicates(["key"])
        )
    return restore_columns(deduplicated, docs)
