"""Predefined corpus jobs. Each reads full tables from a data directory and returns its complete result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, expr

from outskirts.llm import (
    language_id,
    language_model,
    mixing,
    packing,
    pii,
    quality,
    search,
    sharding,
    simhash,
    toxicity,
)
from outskirts.llm.rows import with_sampled_labels
from outskirts.operators.partitioning import repartition_if_small
from outskirts.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
SOURCE_WEIGHTS = (1, 2, 3)
N_SHARDS = 24


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the evaluation fold. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the definite spans, plus a list of all detected spans."""

    def serialize_spans(column: str) -> str:
        return f"concat_ws(',', transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)))"

    detected = pii.detect_pii(load_documents(spark, data_dir).select("doc_id", "text"))
    return detected.withColumn(
        "certain", expr("filter(spans, s -> s.is_certain)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(certain, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in ("email", "ip", "card", "phone")
        ),
        f"sha2({serialize_spans('certain')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours by inner product for every hundredth embedding, excluding self-matches."""
    vectors = search.quantize(read_table(spark, data_dir, "embeddings"), scale=1024)
    return search.top_inner_products(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document likelihoods under a subword model of the corpus, holding one in seven out of training."""
    return language_model.score_documents(
        load_documents(spark, data_dir), _is_held_out(7)
    )


def toxicity_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Learn a toxicity lexicon from the labels in ``data_dir``, holding one in four out of training."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(4))
    return toxicity.learn_lexicon(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the terms that contributed to it."""
    scored = toxicity.score_toxicity(
        load_documents(spark, data_dir), toxicity_lexicon(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        col("toxicity").alias("score"),
        col("is_toxic").cast("int").alias("predicted"),
        concat_ws(",", "toxic_terms").alias("terms"),
    )


def quality_decisions(
    spark: SparkSession, data_dir: str, max_trusted: int = 50_000
) -> DataFrame:
    """Flag documents to keep for training, using up to ``max_trusted`` labelled as high quality as the target."""
    docs = load_documents(spark, data_dir)
    positive_labels = read_table(spark, data_dir, "labels").filter("quality = 1")
    labelled = with_sampled_labels(docs, positive_labels, "quality", max_trusted)
    model = quality.LikelihoodRatio.fit(
        labelled.selectExpr("text", "label = 1 AS in_target", "true AS in_raw")
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.score_quality(docs, model).select(
        "doc_id", *metric_columns, "base_failed", "kept", "log_ratio"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix whose source weights cycle through 1, 2 and 3."""
    docs = load_documents(spark, data_dir)
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = "size * copies AS taken"
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum in place of its token ids."""
    chunks = packing.tokenize_and_chunk(docs, SEQUENCE_TOKENS, END_ID)
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents packed into 4,096-token training sequences."""
    return sequence_layout(load_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(load_documents(spark, data_dir))
    hex_fingerprint = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return groups.selectExpr(
        "doc_id", hex_fingerprint, "component_id", "component_size"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by byte size, co-locating identical texts."""
    assignments = sharding.assign_shards(load_documents(spark, data_dir), N_SHARDS)
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page, training the text model on the language-labelled documents."""
    model = language_id.TextModel.fit(load_documents(spark, data_dir))
    return language_id.identify_languages(
        repartition_if_small(read_table(spark, data_dir, "pages")), model
    )
