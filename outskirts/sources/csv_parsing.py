"""Executor-side CSV parsing: validate each file split and emit its records in small blocks."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, islice

import pyarrow as pa

from outskirts.errors import InputError
from outskirts.functions.columns import make_unique_names
from outskirts.sources.encodings import iter_valid_decodings
from outskirts.sources.pieces import split_archived_file, read_bom, read_split

BLOCK_SCHEMA = """file_path string, header array<string>, first_record bigint, first_row bigint,
                  records array<array<string>>"""
# The first pass emits three row types: split validation results, record blocks, and splits of large archived files.
FIRST_PASS_SCHEMA = f"""{BLOCK_SCHEMA}, run string, n_bytes bigint, start bigint, stop bigint, uri string,
    content binary, guessed string, headers map<string, array<string>>, n_lines bigint, width int, error string"""
# A split only reaches this size if a single record does, which would exceed Spark's row size limit.
_MAX_PIECE_BYTES = 2**31 - 1
_BLOCK_RECORDS = 64
_UNCLOSED_QUOTE_ERROR = "a quoted field is never closed"


def column_names(header: Sequence[str]) -> list[str]:
    """Return unique column names for a header, naming empty columns by position and numbering duplicates."""
    return make_unique_names(
        name or f"Unnamed: {position}" for position, name in enumerate(header)
    )


def _parse_records(text: str) -> Iterator[list[str]]:
    csv.field_size_limit(_MAX_PIECE_BYTES)
    return filter(None, csv.reader(io.StringIO(text, newline=""), strict=True))


@dataclass
class FirstPassParser:
    """Validates a task's splits. With ``keep_records``, also emits the records of valid single-split files.

    Consecutive files in a directory form a ``run``, identified by the first file's path. Rows are numbered from the
    start of the run, so computing global row positions needs one offset per run rather than one per file.
    """

    encodings: Sequence[str]
    keep_records: bool
    run: str | None = None
    n_run_rows: int = 0

    def __call__(self, source: pa.NativeFile, piece: dict) -> Iterator[dict]:
        if splits := split_archived_file(source, piece):
            yield from splits
            return
        validation, rows = self._parse(source, piece)
        is_whole_file = piece["stop"] - piece["start"] == piece["n_bytes"]
        if not is_whole_file or "content" in piece:
            self.run, self.n_run_rows = None, 0
        if (
            self.keep_records
            and is_whole_file
            and len(rows) > 1
            and validation["width"] == len(rows[0])
        ):
            validation["run"] = self.run = self.run or piece["file_path"]
            common_fields = {"run": self.run, "header": column_names(rows[0])}
            yield from (
                block | common_fields for block in _blocks(rows[1:], 0, self.n_run_rows)
            )
            self.n_run_rows += len(rows) - 1
        yield validation

    def check(self, source: pa.NativeFile, piece: dict) -> Iterator[dict]:
        yield self._parse(source, piece)[0]

    def _parse(
        self, source: pa.NativeFile, piece: dict
    ) -> tuple[dict, list[list[str]]]:
        """Return a split's validation result (counts, error, candidate header per valid encoding) and parsed rows."""
        size = piece["stop"] - piece["start"]
        error = (
            f"{_UNCLOSED_QUOTE_ERROR}, or a record exceeds 2 GB"
            if size > _MAX_PIECE_BYTES
            else None
        )
        bom, body = (read_bom(source), b"") if error else read_split(source, piece)
        # Other splits of the same file may rule out an encoding, so a partial file reports every valid one.
        max_decodings = 1 if size == piece["n_bytes"] else None
        encodings = [piece["guessed"]] if piece.get("guessed") else self.encodings
        texts = dict(islice(iter_valid_decodings(bom, body, encodings), max_decodings))

        rows = []
        try:
            rows = list(_parse_records(next(iter(texts.values()), "")))
        except csv.Error as exc:
            error = (
                _UNCLOSED_QUOTE_ERROR
                if "end of data" in str(exc)
                else "text follows a closing quote"
            )
        headers = [
            (name, column_names(next(_parse_records(text))) if rows else None)
            for name, text in texts.items()
        ]
        max_fields = max(map(len, rows), default=0)
        return {
            "headers": headers,
            "n_lines": len(rows),
            "width": max_fields,
            "error": error,
        }, rows


def parse_piece(source: pa.NativeFile, piece: dict) -> Iterator[dict]:
    """Parse a split into record blocks, once its file has been validated and its record offsets are known."""
    _, text = next(
        iter_valid_decodings(*read_split(source, piece), [piece["encoding"]])
    )
    records = list(islice(_parse_records(text), piece["has_header"], None))
    if len(records) != piece["n_piece_records"]:
        raise InputError(f"{piece['file_path']} changed while it was being read")
    return _blocks(records, piece["first_record"], piece["first_row"])


def _blocks(
    records: Iterable[list[str]], first_record: int, first_row: int
) -> Iterator[dict]:
    for block in batched(records, _BLOCK_RECORDS):
        yield {"records": block, "first_record": first_record, "first_row": first_row}
        first_record = first_record + len(block)
        first_row = first_row + len(block)
