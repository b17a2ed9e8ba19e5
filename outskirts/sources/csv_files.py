"""Read multiple CSV files, each with its own encoding and header, as a single table.

Spark's CSV source supports one encoding per scan, aligns columns by position, and cannot reject an entire
file. Here a first pass validates each file split and counts its records, which gives each file's status and
every record's position without sorting the records. A task that reads a whole file can validate it and retain
its records immediately. Only the splits of large files are read again, after file-level validation.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    count,
    expr,
    lit,
    transform,
)

from outskirts.errors import InputError
from outskirts.functions.cells import (
    COMMON_TYPE_SQL,
    SQL_TYPES,
    infer_cell_type,
    try_cast_cell,
    replace_null_tokens,
)
from outskirts.functions.columns import (
    array_of,
    make_unique_names,
    select_columns,
    slot,
    unpivot_array,
)
from outskirts.operators.partitioning import join_lookup, with_prefix_sums
from outskirts.settings import DEFAULTS, Settings
from outskirts.sources.csv_parsing import (
    BLOCK_SCHEMA,
    FIRST_PASS_SCHEMA,
    FirstPassParser,
    parse_piece,
)
from outskirts.sources.encodings import (
    DETECTABLE_ENCODINGS,
    first_matching_encoding,
    guess_encodings,
)
from outskirts.sources.files import list_folder
from outskirts.sources.pieces import split_files, map_files
from outskirts.storage import materialize, save_table

log = logging.getLogger(__name__)

OK = "ok"
IGNORED = "ignored"
UNDECODABLE = "undecodable"
EMPTY = "empty"
MALFORMED = "malformed"
# More distinct column names than this indicates missing header rows, and would be too wide for a single table.
MAX_COLUMNS = 10_000
# Hash table overhead per file or column entry, excluding the name itself.
_ENTRY_BYTES = 64


@dataclass(frozen=True)
class CsvColumn:
    name: str
    type: str
    n_values: int


@dataclass(frozen=True)
class CsvTable:
    """Typed records loaded from a set of CSV files.

    ``rows`` contains the ``key`` and ``origin`` columns, then ``columns``, then the columns listed in ``citation``.
    """

    rows: DataFrame
    key: str
    origin: str
    columns: list[CsvColumn]
    files: CsvFiles
    citation: list[str]

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    def save(self, path: str) -> None:
        """Save the key and typed columns, overwriting any existing table. Read it with ``storage.load_table``."""
        save_table(select_columns(self.rows, [self.key, *self.names]), path)


class CsvFiles:
    """A validated set of CSV files. The constructor runs the first pass.

    Set ``keep_records=False`` if only file statuses, headers or positions are needed. Records remain available,
    but accessing them rereads the files.
    """

    def __init__(
        self,
        files_df: DataFrame,
        settings: Settings = DEFAULTS,
        keep_records: bool = True,
    ):
        encodings_to_try = candidate_encodings = settings.encodings
        if settings.guess_encodings:
            encodings_df = guess_encodings(files_df).selectExpr(
                "file_path", "encoding AS guessed", "1L AS n_rows"
            )
            files_df = _left_join_lookup(files_df, encodings_df, "file_path")
            encodings_to_try = ()
            candidate_encodings = DETECTABLE_ENCODINGS
        splits = split_files(files_df)
        parser = FirstPassParser(encodings_to_try, keep_records)
        self._n_tasks = splits.n_tasks
        self._contents = None
        self._first_pass = checks_df = materialize(
            map_files(splits.rows, parser, FIRST_PASS_SCHEMA)
        )
        if "content" in files_df.columns:
            splits_df = checks_df.filter("content IS NOT NULL").select(
                *splits.rows.columns
            )
            checks_df = checks_df.union(
                map_files(
                    splits_df.repartition(self._n_tasks),
                    parser.check,
                    FIRST_PASS_SCHEMA,
                )
            )
            self._contents = splits_df.select("file_path", "start", "content")
        self._checked = materialize(
            _resolve_file_status(
                checks_df.filter("n_lines IS NOT NULL"), candidate_encodings
            )
        )

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        folder: str,
        settings: Settings = DEFAULTS,
        known_as: str | None = None,
    ) -> CsvFiles:
        """Read a folder's ``*.csv`` files non-recursively. Paths are prefixed with ``known_as`` or the folder name."""
        files_df = list_folder(spark, folder, known_as).filter(
            "endswith(file_path, '.csv')"
        )
        if files_df.isEmpty():
            raise InputError(f"the input folder has no CSV file: {folder}")
        return cls(files_df, settings)

    @property
    def verdicts(self) -> DataFrame:
        """Validation results, one row per file. Header and record count are null unless the status is ``ok``."""
        first_splits_df = self._checked.filter("start = 0")
        return first_splits_df.select(
            "file_path", "status", "reason", "encoding", "header", "n_records"
        )

    @property
    def set_aside(self) -> DataFrame:
        return self.verdicts.filter(f"status != '{OK}'").select(
            "file_path", "status", "reason"
        )

    def layouts(self) -> DataFrame:
        """Return one row per distinct header, with its missing columns and its file and record counts."""
        all_names_df = self._places.agg(
            expr("sort_array(collect_list(struct(place, column_name))).column_name")
        )
        missing_columns = array_except(all_names_df.scalar(), "header")
        layouts_df = self._headers.withColumns(
            {"column_names": col("header"), "lacking_columns": missing_columns}
        )
        return layouts_df.select(
            "first_file", "column_names", "lacking_columns", "n_files", "n_records"
        )

    def positions(self) -> DataFrame:
        """Return each record's ``row_index``, ``file_path`` and ``record_no`` without rereading the files."""
        splits_df = self._numbered.repartition(self._n_tasks)
        offsets_df = splits_df.selectExpr(
            "*", "explode(sequence(0L, n_piece_records - 1)) AS offset"
        )
        return offsets_df.selectExpr(
            "first_row + offset AS row_index",
            "file_path",
            "first_record + offset AS record_no",
        )

    def records(self, columns: Sequence[str], numbered: bool = False) -> DataFrame:
        """Return ``file_path``, ``record_no`` and the given columns as strings under positional aliases.

        Null tokens and missing cells become null. ``numbered`` adds a global ``row_index`` across all files.
        """
        names = lit(list(columns)).cast("array<string>")
        header_indices = transform(
            names, lambda name: array_position("header", name).cast("int") - 1
        )
        records_df = _explode_records(
            self._blocks(numbered).withColumn("in_header", header_indices)
        )
        cell_exprs = (
            f"{replace_null_tokens(f'get(record, in_header[{i}])')} AS {slot(i)}"
            for i in range(len(columns))
        )
        return records_df.selectExpr(
            *(["row_index"] if numbered else []), "file_path", "record_no", *cell_exprs
        )

    def cells(self) -> DataFrame:
        """Return one row per non-null cell. Records are zipped with their own header, so there is no column limit."""
        return _explode_cells(self._blocks())

    def column_types(self) -> DataFrame:
        """Return each column's index by first appearance and its type, inferred from all values in all files."""
        stats_df = materialize(self._describe_columns(self._blocks()))
        indexed_df = with_prefix_sums(
            stats_df, ["place"], {"column_no": "1"}, n_rows=stats_df.count()
        )
        return indexed_df.selectExpr(
            "column_name", "int(column_no) AS column_no", "column_type", "n_values"
        )

    def type_conflicts(self, min_match_ratio: float = 0.9) -> DataFrame:
        """Return cells that prevent a column from being inferred as numeric or boolean, with the expected type.

        A single invalid string makes an entire numeric column categorical, so these are worth fixing at the source.
        """
        blocks_df = self._blocks()
        type_counts = {"float": "n_integer + n_float", "boolean": "n_boolean"}
        mostly_matches = f"BETWEEN {min_match_ratio}D * n_values AND n_values - 1"
        when_clauses = " ".join(
            f"WHEN {n_matching} {mostly_matches} THEN '{name}'"
            for name, n_matching in type_counts.items()
        )
        expected_df = self._describe_columns(blocks_df).selectExpr(
            "column_name",
            f"CASE {when_clauses} END AS expected_type",
            "n_values AS n_rows",
        )
        cells_df = _left_join_lookup(
            _explode_cells(blocks_df),
            expected_df.filter("expected_type IS NOT NULL"),
            "column_name",
        )
        is_conflict = " OR ".join(
            f"expected_type = '{t}' AND {try_cast_cell('cell', t)} IS NULL"
            for t in type_counts
        )
        return cells_df.filter(is_conflict).select(
            "column_name", "expected_type", "file_path", "record_no", "cell"
        )

    def load(self, cite: Sequence[str] = ()) -> CsvTable:
        """Load the typed table and materialize it so that later passes do not reread the files.

        If ``cite`` lists columns, each record also keeps its record number within its file and the raw text of those
        columns, regardless of their inferred type. Missing cells are null.
        """
        stats_df = (
            self._describe_columns(self._blocks())
            .orderBy("place")
            .limit(MAX_COLUMNS + 1)
        )
        columns = [
            CsvColumn(*row)
            for row in stats_df.select(
                "column_name", "column_type", "n_values"
            ).collect()
        ]
        if len(columns) > MAX_COLUMNS:
            raise InputError(
                f"one table cannot have over {MAX_COLUMNS} columns; do all files have a header?"
            )
        names = [column.name for column in columns]
        cast_exprs = (
            f"cast({slot(i)} AS {SQL_TYPES[column.type]}) AS {slot(i)}"
            for i, column in enumerate(columns)
        )
        lineage_aliases = {"record_no": "record_no"} if cite else {}
        lineage_aliases |= {
            slot(i): f"{name}_text" for i, name in enumerate(cite, start=len(names))
        }
        records_df = self.records([*names, *cite], numbered=True)
        typed_df = materialize(
            records_df.selectExpr(
                "row_index", "file_path", *cast_exprs, *lineage_aliases
            )
        )
        key, path_column, *lineage_columns = make_unique_names(
            ["row_index", "file_path", *lineage_aliases.values()], names
        )
        log.info(
            "Loaded %d columns: %s",
            len(columns),
            ", ".join(f"{c.name} ({c.type})" for c in columns),
        )
        return CsvTable(
            typed_df.toDF(key, path_column, *names, *lineage_columns),
            key,
            path_column,
            columns,
            self,
            lineage_columns,
        )

    def _blocks(self, numbered: bool = False) -> DataFrame:
        """Return the records of all valid files in small blocks. ``first_row`` is global only if ``numbered``."""
        blocks_df = self._first_pass.filter("records IS NOT NULL")
        if numbered:
            offsets_df = self._numbered.filter("run = file_path").selectExpr(
                "run", "first_row AS run_start", "1L AS n_rows"
            )
            blocks_df = join_lookup(
                blocks_df, offsets_df, "run", self._sizes["run_bytes"] or 0, offsets_df
            )
            blocks_df = blocks_df.withColumn("first_row", expr("run_start + first_row"))
        blocks_df = blocks_df.select(
            "file_path", "header", "first_record", "first_row", "records"
        )
        return (
            blocks_df.union(self._second_pass) if self._sizes["n_unread"] else blocks_df
        )

    @cached_property
    def _second_pass(self) -> DataFrame:
        splits_df = self._numbered.filter("run IS NULL")
        if self._contents is None:
            splits_df = splits_df.repartition(self._n_tasks, "file_path", "start")
        else:
            splits_df = self._contents.join(splits_df, ["file_path", "start"])
        return materialize(map_files(splits_df, parse_piece, BLOCK_SCHEMA))

    def _describe_columns(self, blocks_df: DataFrame) -> DataFrame:
        """Return each column's ``place``, cell counts by narrowest type (``n_integer`` etc.) and inferred type."""
        type_counts_df = (
            _explode_cells(blocks_df)
            .groupBy("column_name", expr(infer_cell_type("cell")).alias("type"))
            .count()
        )
        count_exprs = (
            expr(f"sum(if(type = '{name}', count, 0)) AS n_{name}")
            for name in SQL_TYPES
        )
        return (
            type_counts_df.unionByName(self._places, allowMissingColumns=True)
            .groupBy("column_name")
            .agg(
                F.min("place").alias("place"),
                expr("coalesce(sum(count), 0) AS n_values"),
                *count_exprs,
            )
            .withColumn("column_type", expr(COMMON_TYPE_SQL))
        )

    @cached_property
    def _sizes(self) -> Row:
        run_bytes = f"sum(if(run = file_path, octet_length(run) + {_ENTRY_BYTES}, 0)) AS run_bytes"
        return self._readable.selectExpr(
            "count(*) AS n_pieces", "count_if(run IS NULL) AS n_unread", run_bytes
        ).first()

    @property
    def _places(self) -> DataFrame:
        """The file path and header position of each column's first occurrence."""
        columns_df = self.verdicts.selectExpr(
            "file_path", "posexplode(header) AS (position, column_name)"
        )
        return columns_df.groupBy("column_name").agg(
            expr("min(struct(file_path, position)) AS place")
        )

    @property
    def _headers(self) -> DataFrame:
        return (
            self.verdicts.filter(f"status = '{OK}'")
            .groupBy("header")
            .agg(
                F.min("file_path").alias("first_file"),
                count("*").alias("n_files"),
                F.sum("n_records").alias("n_records"),
            )
        )

    @property
    def _readable(self) -> DataFrame:
        return self._checked.filter(f"status = '{OK}' AND n_piece_records > 0").drop(
            "status", "reason"
        )

    @cached_property
    def _numbered(self) -> DataFrame:
        sort_keys = ["file_path", "start"]
        n_splits = self._sizes["n_pieces"]
        return with_prefix_sums(
            self._readable, sort_keys, {"first_row": "n_piece_records"}, n_rows=n_splits
        )


def unpivot_typed_cells(df: DataFrame) -> DataFrame:
    """Unpivot a saved table to one row per non-null cell, with a separate value column for each type."""
    _, *fields = df.schema

    def build_cell_expr(index: int, data_type: str) -> str:
        cast_exprs = (
            f"cast({slot(index) if sql_type == data_type else 'NULL'} AS {sql_type}) AS {name}_value"
            for name, sql_type in SQL_TYPES.items()
        )
        return f"if({slot(index)} IS NULL, NULL, struct({', '.join(cast_exprs)}))"

    cell_schema = ", ".join(
        f"{name}_value: {sql_type}" for name, sql_type in SQL_TYPES.items()
    )
    cells = array_of(
        (
            build_cell_expr(i, field.dataType.simpleString())
            for i, field in enumerate(fields)
        ),
        f"struct<{cell_schema}>",
    )
    unpivoted_df = unpivot_array(
        df.toDF("row_index", *map(slot, range(len(fields)))),
        ["row_index"],
        cells,
        df.columns[1:],
    )
    return unpivoted_df.filter("value IS NOT NULL").selectExpr(
        "row_index", "name AS column_name", "value.*"
    )


def _resolve_file_status(checks_df: DataFrame, encodings: Sequence[str]) -> DataFrame:
    """Return one row per split, with its position in the file and the file-level validation status."""
    location_columns = ["file_path", "start", "stop", "uri", "run"]
    window_prefix = (
        "PARTITION BY file_path ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    file_window = f"OVER ({window_prefix} UNBOUNDED FOLLOWING)"
    preceding_window = f"OVER ({window_prefix} 1 PRECEDING)"
    status_expr = f"""CASE WHEN encoding IS NULL THEN array('{UNDECODABLE}', 'the bytes are valid in no supported encoding')
                       WHEN file_error IS NOT NULL THEN array('{MALFORMED}', file_error)
                       WHEN header IS NULL THEN array('{EMPTY}', 'there is no header')
                       WHEN file_width > size(header)
                           THEN array('{MALFORMED}', 'a record has more fields than the header')
                       ELSE array('{OK}', NULL) END"""
    return (
        checks_df.select(*location_columns, "headers", "n_lines", "width", "error")
        .selectExpr(
            "*",
            f"{first_matching_encoding(f'bool_and(map_contains_key(headers, {{}})) {file_window}', encodings)} AS encoding",
            f"first(error, true) {file_window} AS file_error",
            f"first(if(n_lines > 0, headers, NULL), true) {file_window} AS file_headers",
            f"max(width) {file_window} AS file_width",
            f"sum(n_lines) {file_window} AS file_lines",
            f"coalesce(sum(n_lines) {preceding_window}, 0) AS lines_before",
        )
        .selectExpr(
            "*", "file_headers[encoding] AS header", f"{status_expr} AS verdict"
        )
        .selectExpr(
            *location_columns,
            "encoding",
            "verdict[0] AS status",
            "verdict[1] AS reason",
            f"if(status = '{OK}', header, NULL) AS header",
            f"if(status = '{OK}', file_lines - 1, NULL) AS n_records",
            "lines_before = 0 AS has_header",
            "greatest(lines_before - 1, 0) AS first_record",
            "n_lines - int(lines_before = 0) AS n_piece_records",
        )
    )


def _explode_records(blocks_df: DataFrame) -> DataFrame:
    records_df = blocks_df.selectExpr("*", "posexplode(records) AS (offset, record)")
    return records_df.selectExpr(
        "*", "first_record + offset AS record_no", "first_row + offset AS row_index"
    )


def _explode_cells(blocks_df: DataFrame) -> DataFrame:
    inline_expr = "inline(arrays_zip(header, record)) AS (column_name, cell)"
    cells_df = _explode_records(blocks_df).selectExpr(
        "file_path", "record_no", inline_expr
    )
    return cells_df.filter(f"{replace_null_tokens('cell')} IS NOT NULL")


def _left_join_lookup(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join a lookup table of any size on a string key. Its ``n_rows`` column gives the row count per key."""
    lookup_df = materialize(lookup_df)
    (n_bytes,) = lookup_df.selectExpr(
        f"coalesce(sum(octet_length({join_key}) + {_ENTRY_BYTES}), 0)"
    ).first()
    return join_lookup(df, lookup_df.drop("n_rows"), join_key, n_bytes, lookup_df)
