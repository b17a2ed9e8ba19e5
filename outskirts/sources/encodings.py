"""Character encoding detection based on the full contents of each file."""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator, Sequence
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, row_number, when

from outskirts.functions.code_pages import CODE_PAGES, CodePageModel, DecodingCandidate
from outskirts.settings import DEFAULTS
from outskirts.sources.pieces import (
    BOM_ENCODINGS,
    UNSPLITTABLE_ENCODINGS,
    WIDE_ENCODINGS,
    split_files,
    map_files,
    read_split,
)

_UNAMBIGUOUS_ENCODINGS = ("ascii", "utf-8")
# Escape sequences that 7-bit encodings use to switch from ASCII to another character set.
_ESCAPES = {
    "iso2022-jp": re.compile(rb"\x1b(?:\$[@B]|\(J)"),
    "iso2022-kr": re.compile(rb"\x1b\$\)C"),
}
_ANY_ESCAPE = re.compile(rb"\x1b[$(]|\x00")
_HEAD_BYTES = 64 * 2**10
DETECTABLE_ENCODINGS = (*_UNAMBIGUOUS_ENCODINGS, *UNSPLITTABLE_ENCODINGS, *CODE_PAGES)


def iter_valid_decodings(
    bom: bytes, body: bytes, encodings: Sequence[str]
) -> Iterator[tuple[str, str]]:
    """Yield ``(encoding, text)`` for each encoding that decodes the bytes. A BOM overrides ``encodings``."""
    if list(encodings) == ["utf-32"]:
        # The UTF-32 LE BOM starts with the UTF-16 LE BOM, so let the codec read it.
        bom, body = b"", bom + body
    for name, codec in [BOM_ENCODINGS[bom]] if bom else zip(encodings, encodings):
        try:
            yield name, body.decode(codec)
        except UnicodeDecodeError:
            continue


def first_matching_encoding(sql_condition: str, encodings: Sequence[str]) -> str:
    """Build SQL that returns the first encoding whose name satisfies the condition when substituted for ``{}``."""
    names = dict.fromkeys([*(name for name, _ in BOM_ENCODINGS.values()), *encodings])
    return (
        "CASE "
        + " ".join(
            f"WHEN {sql_condition.format(repr(name))} THEN {name!r}" for name in names
        )
        + " END"
    )


def detect_encodings(
    files: DataFrame, encodings: Sequence[str] = DEFAULTS.encodings
) -> DataFrame:
    """Return each file's BOM encoding or the first of ``encodings`` that decodes the whole file; null if none does."""

    def find_valid_encodings(source: pa.NativeFile, piece: dict) -> Iterator[dict]:
        yield {
            "valid": [
                name
                for name, _ in iter_valid_decodings(
                    *read_split(source, piece), encodings
                )
            ]
        }

    splits = split_files(files, whole_records=False).rows
    return (
        map_files(
            splits,
            find_valid_encodings,
            "file_path string, n_bytes bigint, valid array<string>",
        )
        .groupBy("file_path", "n_bytes")
        .agg(
            expr(
                first_matching_encoding(
                    "bool_and(array_contains(valid, {}))", encodings
                )
            ).alias("encoding")
        )
        .select("file_path", "encoding", "n_bytes")
    )


def guess_encodings(files: DataFrame) -> DataFrame:
    """Infer each file's most likely encoding (Unicode or a legacy code page) and its language.

    Successful decoding cannot distinguish code pages: Korean and Chinese files are valid EUC-JP, and almost any input
    is valid Latin. Each split is therefore scored by its surprisal under every candidate decoding, and the per-file
    totals are compared. ``confidence`` is the probability of the best candidate's text, penalized for unusual letters,
    which suggest an unsupported code page. Binary files get a null encoding and a confidence of 0.
    """
    model = CodePageModel()

    def score_split(source: pa.NativeFile, piece: dict) -> Iterator[dict]:
        bom, body = read_split(source, piece)
        if wide_encoding := _detect_wide_encoding(source):
            candidates = (
                [DecodingCandidate(wide_encoding)]
                if _is_wide_text(source, piece, wide_encoding)
                else []
            )
        else:
            candidates = [
                DecodingCandidate(name)
                for name, _ in iter_valid_decodings(
                    bom, body, _unambiguous_encodings(body)
                )
            ]
            is_resolved = (
                bom or candidates and piece["stop"] - piece["start"] == piece["n_bytes"]
            )
            candidates += (
                []
                if is_resolved
                else model.readings(body, is_start=piece["start"] == 0)
            )
        yield {
            "readings": [
                *candidates,
                DecodingCandidate(None, bits=model.bits_as_noise(body), digest=-1),
            ]
        }

    struct_ddl = "struct<encoding string, language string, bits double, n_letters bigint, n_odd double, digest bigint>"
    schema = f"file_path string, n_bytes bigint, readings array<{struct_ddl}>"
    totals = (
        map_files(split_files(files, whole_records=False).rows, score_split, schema)
        .selectExpr("file_path", "n_bytes", "inline(readings)")
        .groupBy("file_path", "n_bytes", "encoding", "language")
        .agg(
            *(F.sum(name).alias(name) for name in DecodingCandidate._fields[2:]),
            count("*").alias("n_pieces"),
        )
    )
    window = Window.partitionBy("file_path")
    is_unambiguous = expr("encoding IS NOT NULL AND language IS NULL")
    weight = F.pow(2.0, F.min("bits").over(window) - col("bits"))
    probability = F.sum("weight").over(
        Window.partitionBy("file_path", "digest")
    ) / F.sum("weight").over(window)
    fit_score = expr(
        "pow(1 - least(greatest(coalesce(try_divide(n_odd, n_letters), 1), 0), 1), 6)"
    )
    confidence = (
        when(is_unambiguous, 1.0)
        .when(col("encoding").isNull(), 0.0)
        .otherwise(least(probability, lit(1)) * fit_score)
    )
    return (
        totals.withColumn("fits_all", col("n_pieces") == F.max("n_pieces").over(window))
        .filter("fits_all")
        .withColumn("weight", weight)
        .withColumn("confidence", confidence)
        .withColumn(
            "place",
            row_number().over(
                window.orderBy(is_unambiguous.desc(), "bits", "encoding", "language")
            ),
        )
        .filter("place = 1")
        .select("file_path", "encoding", "confidence", "language", "n_bytes")
    )


def _detect_wide_encoding(source: pa.NativeFile) -> str | None:
    """Detect UTF-32 or BOM-less UTF-16 when the start of the file contains NUL bytes but decodes to lines of text."""
    head = source.read_at(_HEAD_BYTES, 0)
    has_utf32_bom = head.startswith((codecs.BOM_UTF32_LE, codecs.BOM_UTF32_BE))
    if b"\0" not in head or not has_utf32_bom and head.startswith(tuple(BOM_ENCODINGS)):
        return None
    for encoding in WIDE_ENCODINGS[:1] if has_utf32_bom else WIDE_ENCODINGS[1:]:
        with suppress(UnicodeDecodeError):
            text = codecs.getincrementaldecoder(encoding)().decode(
                head, final=len(head) == source.size()
            )
            if "\0" not in text and (has_utf32_bom or re.search(r"[,\r\n]", text)):
                return encoding
    return None


def _is_wide_text(source: pa.NativeFile, piece: dict, encoding: str) -> bool:
    """Return whether a split is valid in a wide encoding. Offsets may fall mid-character, so they are rounded down."""
    start, stop = (
        pos if pos == piece["n_bytes"] else pos - pos % 4
        for pos in (piece["start"], piece["stop"])
    )
    bom = source.read_at(4, 0) if encoding == "utf-32" and start else b""
    try:
        (bom + source.read_at(stop - start, start)).decode(encoding, "surrogatepass")
    except UnicodeDecodeError:
        return False
    return True


def _unambiguous_encodings(body: bytes) -> list[str]:
    """Return the encodings for which successful decoding is conclusive. Escapes or NUL bytes rule out plain ASCII."""
    if body.isascii() and _ANY_ESCAPE.search(body):
        return [name for name, pattern in _ESCAPES.items() if pattern.search(body)]
    # A split without escape sequences may still belong to a file that contains them.
    return [*_UNAMBIGUOUS_ENCODINGS, *_ESCAPES]
