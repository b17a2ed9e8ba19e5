"""Corpus pipeline that filters, deduplicates, redacts, mixes and packs raw documents into training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory. All stages except the last preserve
the columns of ``docs``, including extra ones. Null text is treated as empty and stays null, ids may be null or
duplicated, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from outskirts.llm import mixing, packing, pii, queries, simhash, toxicity
from outskirts.storage import discard, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, queries.toxicity_lexicon(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` where the text changes. No rows are dropped."""
    return pii.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Copies keep their id; texts without words are dropped."""
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each document copy, with its position in a training sequence."""
    return queries.sequence_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    return _apply_stages(STAGES, spark, sf_dir)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like ``run``, but return one row per sequence with its token ids, ready for training."""
    chunks = packing.tokenize_and_chunk(
        _apply_stages(STAGES[:-1], spark, sf_dir),
        queries.SEQUENCE_TOKENS,
        queries.END_ID,
    )
    return packing.assemble_sequences(
        packing.pack_pieces(chunks, queries.SEQUENCE_TOKENS)
    )


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = queries.load_documents(spark, sf_dir)
    for _, stage in stages:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        discard(previous_docs)
    return docs
