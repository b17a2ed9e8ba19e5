"""Divide large CSV files into splits (pieces) aligned to record boundaries, so tasks can read one file in parallel.

A line break ends a record only outside quotes, and the quote state at any offset depends on all preceding
bytes. Each block is therefore scanned to find its final quote state for both possible initial states. A window
over the scan results, one small row per block, then resolves the actual state of every block.

Splitting is encoding-agnostic because the comma, quote, CR and LF bytes never occur inside another character
in the supported encodings. UTF-16 is detected by its byte order mark (BOM) and scanned by code unit.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterable, Iterator
from copy import copy
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from outskirts.operators.partitioning import (
    TASK_BYTES,
    estimate_source_bytes,
    repartition_if_small,
    with_prefix_sums,
)
from outskirts.sources.files import FileSystemResolver
from outskirts.storage import materialize

BLOCK_BYTES = 8 * 2**20
# Maps each BOM to its reported encoding name and the codec for the bytes that follow it.
BOM_ENCODINGS = {
    codecs.BOM_UTF8: ("utf-8-sig", "utf-8"),
    codecs.BOM_UTF16_LE: ("utf-16", "utf-16-le"),
    codecs.BOM_UTF16_BE: ("utf-16", "utf-16-be"),
}
# Encodings that are only detected heuristically. Their characters can contain quote or line break bytes.
WIDE_ENCODINGS = ("utf-32", "utf-32-le", "utf-32-be", "utf-16-le", "utf-16-be")
UNSPLITTABLE_ENCODINGS = (*WIDE_ENCODINGS, "iso2022-jp", "iso2022-kr")

_BATCH_BYTES, _BATCH_ROWS = 2**20, 10_000
_CODE_UNITS = {codecs.BOM_UTF16_LE: "<u2", codecs.BOM_UTF16_BE: ">u2"}
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 64 * 2**10
_LOOKAHEAD_BYTES = 64 * 2**10
# A quote opens a quoted field only at the start of the field; elsewhere it is a literal character.
_QUOTED = rb'(?<=[^,\r\n])"|"(?:[^"]++|"")*+"'
_OUTSIDE_QUOTES = re.compile(rb'(?:[^"]++|' + _QUOTED + rb")*+")
_RECORD = re.compile(rb'(?:[^"\r\n]++|' + _QUOTED + rb")*+[\r\n]")
_LINE_BREAK = re.compile(rb"[\r\n]")


def read_bom(source: pa.NativeFile) -> bytes:
    head = source.read_at(3, 0)
    return next((bom for bom in BOM_ENCODINGS if head.startswith(bom)), b"")


def read_split(source: pa.NativeFile, piece: dict) -> tuple[bytes, bytes]:
    """Return the file's BOM, if any, and the split's bytes excluding the BOM."""
    bom = read_bom(source)
    start, stop = (
        (0, source.size()) if "content" in piece else (piece["start"], piece["stop"])
    )
    start = max(start, len(bom))
    return bom, source.read_at(stop - start, start)


def map_files(
    files: DataFrame, func: Callable[[pa.NativeFile, dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Open each row's file and emit the records from ``func``, which inherit the row's fields except ``content``.

    Each task gets its own copy of ``func``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        resolver = FileSystemResolver()
        task_func = copy(func)
        results = []
        n_bytes = 0
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            with resolver.open(file) as source:
                results += [
                    file | {"content": None} | result
                    for result in task_func(source, file)
                ]
            n_bytes += file["stop"] - file["start"] if "stop" in file else 0
            if n_bytes >= _BATCH_BYTES or len(results) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return files.mapInArrow(process_partition, schema)


@dataclass(frozen=True)
class FileSplits:
    """A file set with one row per byte range from ``start`` to ``stop``, and a task count based on its total size."""

    rows: DataFrame
    n_tasks: int


def split_files(files: DataFrame, whole_records: bool = True) -> FileSplits:
    """Split a directory's large files on record boundaries, or on line boundaries if ``whole_records`` is false.

    Each task gets a balanced, contiguous range of splits, ordered by path and offset. Archived files are already
    loaded in their tasks and are not split here; see ``split_archived_file``.
    """
    n_cores = files.sparkSession.sparkContext.defaultParallelism
    splits = files.selectExpr("*", "0L AS start", "n_bytes AS stop")
    if "content" in files.columns:
        return FileSplits(
            repartition_if_small(splits),
            max(n_cores, (estimate_source_bytes(files) or 0) // TASK_BYTES),
        )

    is_large = f"n_bytes > {BLOCK_BYTES}"
    if "guessed" in files.columns:
        is_large += f" AND coalesce(guessed, '') NOT IN {UNSPLITTABLE_ENCODINGS}"
    agg_exprs = (
        "count(*)",
        f"any({is_large})",
        f"coalesce(sum(n_bytes + {_OPEN_COST_BYTES}), 0)",
    )
    n_files, has_large_files, total_cost = files.selectExpr(*agg_exprs).collect()[0]
    n_tasks = max(n_cores, total_cost // TASK_BYTES)
    if has_large_files:
        large_file_splits = materialize(
            _split_stored_files(files.where(is_large), n_tasks, whole_records)
        )
        splits = splits.where(f"NOT ({is_large})").unionByName(
            large_file_splits, allowMissingColumns=True
        )

    cost_exprs = {"work_before": f"stop - start + if(start = 0, {_OPEN_COST_BYTES}, 0)"}
    ordered = with_prefix_sums(
        splits,
        ["file_path", "start"],
        cost_exprs,
        n_rows=n_files + total_cost // BLOCK_BYTES,
    )
    partitioned = ordered.repartitionById(
        n_tasks, expr(f"int(work_before DIV {total_cost // n_tasks + 1})")
    )
    return FileSplits(
        partitioned.drop("work_before").sortWithinPartitions("file_path", "start"),
        n_tasks,
    )


def _split_stored_files(
    files: DataFrame, n_tasks: int, whole_records: bool
) -> DataFrame:
    blocks = files.selectExpr(
        "*", f"explode(sequence(0L, n_bytes - 1, {BLOCK_BYTES}L)) AS offset"
    )
    reports = map_files(
        blocks.repartition(n_tasks),
        _scan_quote_state,
        """file_path string, n_bytes bigint, uri string, guessed string,
           line_start bigint, record_start bigint, if_plain int, if_quoted int""",
    )
    starts = (
        _resolve_record_starts(reports)
        if whole_records
        else reports.withColumnRenamed("line_start", "start")
    )
    stop_expr = "coalesce(lead(start) OVER (PARTITION BY file_path ORDER BY start), n_bytes) AS stop"
    return starts.selectExpr(
        "file_path", "n_bytes", "uri", "guessed", "start", stop_expr
    ).where("start < stop")


def split_archived_file(source: pa.NativeFile, file: dict) -> list[dict]:
    """Return the splits of a large archived file, each prefixed with its BOM, or an empty list for any other file.

    An archived file is a single binary value, so the task that holds it computes all split boundaries.
    """
    if (
        "content" not in file
        or file["n_bytes"] <= BLOCK_BYTES
        or file.get("guessed") in UNSPLITTABLE_ENCODINGS
    ):
        return []
    boundaries, in_quotes = {file["n_bytes"]}, False
    for offset in range(0, file["n_bytes"], BLOCK_BYTES):
        for scan_result in _scan_quote_state(source, file | {"offset": offset}):
            boundaries.add(scan_result["record_start" if in_quotes else "line_start"])
            in_quotes = scan_result["if_quoted" if in_quotes else "if_plain"]
    splits = (
        {"start": start, "stop": stop}
        for start, stop in pairwise(sorted(boundaries - {None}))
    )
    return [
        split | {"content": b"".join(read_split(source, split))} for split in splits
    ]


def _scan_quote_state(source: pa.NativeFile, block: dict) -> Iterator[dict]:
    """Yield a block's first record offset and final quote state for both initial states, unquoted and quoted."""
    bom = read_bom(source)
    dtype = np.dtype(_CODE_UNITS.get(bom, "u1"))

    def read_code_units(start: int, stop: int) -> bytes:
        data = source.read_at(stop - start, start)
        return (
            np.minimum(np.frombuffer(data, dtype, len(data) // dtype.itemsize), 255)
            .astype(np.uint8)
            .tobytes()
        )

    def find_next_line_start(offset: int, limit: int) -> int | None:
        for start in range(offset, limit, _LOOKAHEAD_BYTES):
            if match := _LINE_BREAK.search(
                read_code_units(start, min(start + _LOOKAHEAD_BYTES, limit))
            ):
                return start + match.end() * dtype.itemsize
        return None

    end = min(block["offset"] + BLOCK_BYTES, block["n_bytes"])
    start = find_next_line_start(block["offset"], end) if block["offset"] else 0
    if start is None:
        return
    lines = read_code_units(
        max(start, len(bom)),
        find_next_line_start(end, block["n_bytes"]) or block["n_bytes"],
    )
    # Fast path: the last few lines almost always give the same final state for both initial states.
    if_plain, if_quoted = _ends_in_quotes(
        lines[lines.rfind(b"\n", 0, len(lines) * 99 // 100) + 1 :]
    )
    if if_plain != if_quoted:
        if_plain, if_quoted = _ends_in_quotes(lines)
    record_match = _RECORD.match(b'"' + lines)
    record_start = record_match and start + (record_match.end() - 1) * dtype.itemsize
    yield {
        "line_start": start,
        "record_start": record_start,
        "if_plain": if_plain,
        "if_quoted": if_quoted,
    }


def _ends_in_quotes(lines: bytes) -> list[int]:
    """Return whether the lines end inside a quoted field, for an unquoted and a quoted initial state respectively."""
    return [
        int(_OUTSIDE_QUOTES.match(text).end() < len(text))
        for text in (lines, b'"' + lines)
    ]


def _resolve_record_starts(reports: DataFrame) -> DataFrame:
    """Add each block's first record offset as ``start``, and drop blocks that lie entirely within one record.

    A block preserves the quote state, flips it, or resets it to a fixed value. A block's initial state is
    therefore the value of the last reset, adjusted for the number of flips since.
    """
    window = "OVER (PARTITION BY file_path ORDER BY line_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        reports.selectExpr("*", f"count_if(if_plain > if_quoted) {window} AS n_flips")
        .selectExpr(
            "*",
            f"last(if(if_plain = if_quoted, if_plain - n_flips, NULL), true) {window} AS settled",
        )
        .selectExpr(
            "*",
            "if((coalesce(settled, 0) + n_flips) % 2 = 0, line_start, record_start) AS start",
        )
        .where("start IS NOT NULL")
    )
