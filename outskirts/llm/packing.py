"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed capacity."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from outskirts.llm.bin_completion import complete_bins
from outskirts.llm.rows import broadcast, to_utf8_bytes, values
from outskirts.storage import discard, materialize

# Each task packs a pool of about this many pieces. The least-filled sequences of several pools are then repacked.
POOL_PIECES = 4096
_MERGED_POOLS = 128
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 48
_ID_BYTES = 4
_DOCS_PER_BATCH = 256
_SPACING_PROBE = " It's  a\tTest,\n\n12 é. \r\n"
_PLAIN_WORD = re.compile(rb"([A-Za-z]+)([!-&(-/:-@]*)")
_PLAIN_PROBES = (
    b"the",
    b"McDonaldsville,",
    b"UNHEARDOF?!",
    b'quick!"#$%&()*+,-./:;<=>?@',
)


class _Encoder(dict):
    """Encodes text as token ids, serialised as little-endian 32-bit integers.

    If the tokenizer discards whitespace, a word's ids are independent of context and are stored in a bounded cache.
    Otherwise, each text is tokenized as a whole.
    """

    def __init__(self, definition: str):
        self.definition = definition

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def drops_spaces(self) -> bool:
        probe = _SPACING_PROBE.encode()
        return self._tokenize(probe) == b"".join(map(self._tokenize, probe.split()))

    @cached_property
    def has_plain_words(self) -> bool:
        """Whether the tokenizer lowercases ASCII words and splits off trailing punctuation before running its model."""
        return all(
            self._plain(*_PLAIN_WORD.fullmatch(word).groups()) == self._tokenize(word)
            for word in _PLAIN_PROBES
        )

    def encode(self, text: bytes) -> bytes:
        return (
            b"".join(map(self.__getitem__, text.split()))
            if self.drops_spaces
            else self._tokenize(text)
        )

    def _tokenize(self, text: bytes) -> bytes:
        return _pack_ids(
            self.tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def _plain(self, letters: bytes, punctuation: bytes) -> bytes:
        """Encode an ASCII word, skipping normalisation and pre-tokenization, which dominate the per-word cost."""
        tokens = self.tokenizer.model.tokenize(letters.lower().decode())
        return _pack_ids([token.id for token in tokens]) + self[punctuation]

    def __missing__(self, word: bytes) -> bytes:
        plain_match = _PLAIN_WORD.fullmatch(word)
        ids = (
            self._plain(*plain_match.groups())
            if plain_match and self.has_plain_words
            else self._tokenize(word)
        )
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def tokenize_and_chunk(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, ``start`` within the document, ``length``, and ``ids`` as
    little-endian 32-bit integers. An empty or null text produces one piece containing only ``end_id``. Duplicate rows
    produce duplicate pieces, and a null ``doc_id`` is preserved. Other columns are ignored, and empty input produces
    empty output.

    The tokenizer defaults to ``word_bpe_49k.json`` in the ``TOKENIZER_DIR`` directory.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    # Workers reuse broadcast values across tasks, so the encoder's word cache stays warm.
    encoder_bc = broadcast(docs, _Encoder(tokenizer_path.read_text("utf-8")))
    end_token = _pack_ids([end_id])
    piece_bytes = capacity * _ID_BYTES

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row in range(0, len(batch), _DOCS_PER_BATCH):
                rows, piece_indices, pieces = [], [], []
                for row, text in enumerate(
                    values(batch["text"].slice(first_row, _DOCS_PER_BATCH)), first_row
                ):
                    ids = encoder_bc.value.encode(text) + end_token
                    for piece_index, start in enumerate(
                        range(0, len(ids), piece_bytes)
                    ):
                        rows.append(row)
                        piece_indices.append(piece_index)
                        pieces.append(ids[start : start + piece_bytes])
                columns = [
                    batch["doc_id"].take(rows),
                    pa.array(piece_indices, pa.int32()),
                    pa.array(pieces, pa.binary()),
                ]
                yield pa.record_batch(columns, ["doc_id", "piece", "ids"])

    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), to_utf8_bytes().alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition, "doc_id bigint, piece int, ids binary"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"octet_length(ids) div {_ID_BYTES} AS length",
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int, max_retries: int = 200) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Only ``length`` is read, and it must be between 1 and ``capacity``; all other columns pass through one shuffle.
    Rows are hashed by position into pools of bounded size to avoid key skew, and each pool is packed by bin
    completion. ``max_retries`` limits the per-pool search for a better packing; every piece is packed regardless.
    Ties in length are broken by the position hash. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    hashed = materialize(
        pieces.select(
            struct("*").alias("piece"),
            col("length").alias("length"),
            xxhash64(monotonically_increasing_id()).alias("draw"),
        )
    )
    n_pieces, n_valid = hashed.selectExpr(
        "count(*)", f"count_if(length BETWEEN 1 AND {capacity})"
    ).first()
    if n_valid < n_pieces:
        raise ValueError(f"every length must lie between 1 and {capacity}")

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("draw")
        bins, offsets = _place(pool["length"].to_pylist(), capacity, max_retries)
        loads = np.bincount(bins, pool["length"].to_numpy())
        placement = {
            "sequence_id": pool["pool"].to_numpy() << 24 | bins,
            "offset": offsets,
            "is_leftover": bins == loads.argmin(),
        }
        return pa.table(dict(zip(pool.column_names, pool.columns)) | placement)

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        leftovers = leftovers.sort_by("draw")
        bins, offsets = _place(leftovers["length"].to_pylist(), capacity, max_retries)
        sequence_ids = np.unique(leftovers["sequence_id"].to_numpy())
        if bins.max() >= len(sequence_ids):
            return leftovers.select(["piece", "sequence_id", "offset"])
        return pa.table(
            {
                "piece": leftovers["piece"],
                "sequence_id": sequence_ids[bins],
                "offset": offsets,
            }
        )

    pooled = hashed.withColumn(
        "pool", pmod("draw", lit(max(1, math.ceil(n_pieces / POOL_PIECES))))
    )
    schema = pooled.selectExpr(
        "*", "0L AS sequence_id", "0L AS offset", "true AS is_leftover"
    ).schema.toNullable()
    packed = materialize(pooled.groupBy("pool").applyInArrow(pack_pool, schema))
    discard(hashed)
    finalized = packed.filter("NOT is_leftover").select(
        "piece", "sequence_id", "offset"
    )
    leftovers = (
        packed.filter("is_leftover")
        .withColumn("pool", expr(f"pool DIV {_MERGED_POOLS}"))
        .groupBy("pool")
    )
    merged = leftovers.applyInArrow(merge_leftovers, finalized.schema)
    return finalized.union(merged).select("piece.*", "sequence_id", "offset")


def _place(
    lengths: list[int], capacity: int, max_retries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack the lengths and return each row's bin index and offset within that bin."""
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    for bin_index, bin_lengths in enumerate(
        complete_bins(lengths, capacity, max_retries)
    ):
        offset = 0
        for length in bin_lengths:
            row = rows_by_length[length].pop()
            bins[row], offsets[row] = bin_index, offset
            offset += length
    return bins, offsets


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per sequence, with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
