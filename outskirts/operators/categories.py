"""Value counts, label encoding and frequency encoding for string columns.

A column's cardinality can be as high as the row count, so counts and codes stay in DataFrames.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from outskirts import storage
from outskirts.functions.columns import (
    array_of,
    alias_by_position,
    double,
    unpivot_array,
    text_columns,
)
from outskirts.operators.partitioning import join_lookup, with_prefix_sums
from outskirts.operators.profile import ColumnProfile
from outskirts.settings import DEFAULTS

LABEL, FREQUENCY = "label", "frequency"
# Placeholder category for nulls when ranking labels.
NULL_LABEL = "nan"
# Hash table overhead per entry, excluding the string itself.
_ENTRY_BYTES = 64
# Lookups up to this size (about 30 entries) are inlined in the query plan instead of joined.
INLINE_BYTES = 2048


def as_category(column: str) -> str:
    return f"coalesce(string({column}), '{NULL_LABEL}')"


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per ``column_no`` and ``category``, using one pre-aggregated shuffle for all columns.

    ``n_rows`` includes nulls under their placeholder category; ``n_values`` excludes them.
    """
    aliased_df, aliases = alias_by_position(df)
    values = array_of((f"string({aliases[name]})" for name in columns), "string")
    return (
        aliased_df.selectExpr(f"posexplode({values}) AS (column_no, value)")
        .groupBy("column_no", expr(as_category("value")).alias("category"))
        .agg(expr("count(*) AS n_rows"), expr("count(value) AS n_values"))
    )


@dataclass(frozen=True)
class CategoryStats:
    """Size statistics for one column's value counts, plus the sums of the squared and cubed counts."""

    n_rows: int = 0
    n_values: int = 0
    n_distinct: int = 0
    n_bytes: int = 0
    n_repeated_bytes: int = 0
    squares: float = 0.0
    cubes: float = 0.0

    @property
    def distinct_ratio(self) -> float:
        return self.n_distinct / max(self.n_rows, 1)

    def encoder(self, label_limit: float = DEFAULTS.label_limit) -> str:
        return LABEL if self.distinct_ratio <= label_limit else FREQUENCY

    @property
    def frequency_variance(self) -> float:
        """The sample variance the column would have after frequency encoding."""
        n_values = max(self.n_values, 1)
        total = self.squares / n_values
        sum_of_squares = self.cubes / n_values**2
        return (sum_of_squares - total**2 / max(self.n_rows, 1)) / max(
            self.n_rows - 1, 1
        )

    def with_singles(self, n_singletons: int, n_text_bytes: int) -> CategoryStats:
        """Return a copy updated with additional singletons (values that occur exactly once)."""
        return replace(
            self,
            n_rows=self.n_rows + n_singletons,
            n_values=self.n_values + n_singletons,
            n_distinct=self.n_distinct + n_singletons,
            n_bytes=self.n_bytes + n_text_bytes + n_singletons * _ENTRY_BYTES,
            squares=self.squares + n_singletons,
            cubes=self.cubes + n_singletons,
        )


def category_stats(
    counts: DataFrame,
    columns: Sequence[str],
    profiles: Mapping[str, ColumnProfile] | None = None,
) -> dict[str, CategoryStats]:
    """Aggregate value counts per column. With ``profiles``, singletons are derived from the totals, not scanned."""
    agg_exprs = (
        "sum(n_rows)",
        "sum(n_values)",
        "count_if(n_values > 0)",
        f"sum(octet_length(category) + {_ENTRY_BYTES}L)",
        f"sum(if(n_values > 1, octet_length(category) + {_ENTRY_BYTES}L, 0))",
        "sum(double(n_values) * n_values)",
        "sum(double(n_values) * n_values * n_values)",
        "sum(n_values * octet_length(category))",
    )
    filtered = counts.filter("NOT is_single") if profiles else counts
    totals = {
        row[0]: row[1:]
        for row in filtered.groupBy("column_no").agg(*map(expr, agg_exprs)).collect()
    }
    stats_by_column = {}
    for column_no, name in enumerate(columns):
        *sums, n_text_bytes = totals.get(column_no, [0])
        stats = CategoryStats(*sums)
        if profiles:
            stats = stats.with_singles(
                profiles[name].n_rows - stats.n_rows,
                profiles[name].n_text_bytes - n_text_bytes,
            )
        stats_by_column[name] = stats
    return stats_by_column


def approx_cardinality(
    df: DataFrame, label_limit: float = DEFAULTS.label_limit, margin: float = 0.03
) -> DataFrame:
    """Estimate each string column's cardinality to about 0.4% in one scan, shuffling only HyperLogLog sketches.

    The encoder is "unsure" when the distinct ratio is within ``margin`` of ``label_limit``.
    """
    columns = text_columns(df)
    aliased_df, aliases = alias_by_position(df)
    # Hash the values first because the sketch ignores empty strings.
    estimates = (
        f"hll_sketch_estimate(hll_sketch_agg(if({aliases[name]} IS NULL, NULL, xxhash64({aliases[name]})), 16))"
        for name in columns
    )
    summary = aliased_df.selectExpr(
        "count(*) AS n_rows", f"{array_of(estimates, 'bigint')} AS estimates"
    )
    ratio = expr("value / greatest(n_rows, 1)")
    encoder = (
        when(ratio < label_limit - margin, LABEL)
        .when(ratio > label_limit + margin, FREQUENCY)
        .otherwise("unsure")
    )
    return unpivot_array(summary, ["n_rows"], "estimates", columns).select(
        col("name").alias("column_name"),
        "n_rows",
        col("value").alias("approx_distinct"),
        encoder.alias("encoder"),
    )


@dataclass(frozen=True)
class EncodedColumn:
    column_no: int
    encoder: str
    stats: CategoryStats

    @property
    def is_inlined(self) -> bool:
        return 0 < self.stats.n_bytes <= INLINE_BYTES


@dataclass(frozen=True)
class Codebook:
    """Category-to-code mappings for string columns. ``entries`` has one row per column_no and category.

    ``repeated`` holds the frequency entries excluding singletons. It is only valid for the training data.
    """

    columns: Mapping[str, EncodedColumn]
    entries: DataFrame | None
    loaded_from: str | None = None
    repeated: DataFrame | None = None

    def attach(
        self, df: DataFrame, aliases: Mapping[str, str], fitted_rows: bool = False
    ) -> tuple[DataFrame, dict[str, str]]:
        """Join the codes for the columns in ``aliases``; return the result and a SQL expression for each code.

        Unseen labels map to null. Unseen or null frequency values map to 0. With ``fitted_rows``, the stored
        counts identify hot keys; otherwise keys are counted in ``df`` if a join requires a shuffle.
        """
        code_exprs, lookups = self._inlined(aliases), []
        for name in aliases.keys() - code_exprs.keys():
            column = self.columns[name]
            entries = self.entries
            n_bytes = column.stats.n_bytes
            code_exprs[name] = f"_code{column.column_no}"
            if (
                fitted_rows
                and column.encoder == FREQUENCY
                and self.repeated is not None
            ):
                # Most values in these columns are singletons, which share one code and can be left out of the join.
                singleton_code = double(1 / max(column.stats.n_values, 1))
                entries = self.repeated
                n_bytes = column.stats.n_repeated_bytes
                code_exprs[name] = f"coalesce({code_exprs[name]}, {singleton_code})"
            lookups.append(
                (
                    n_bytes,
                    column.column_no,
                    aliases[name],
                    entries.filter(f"column_no = {column.column_no}"),
                )
            )

        joined, total_bytes = df, 0
        for n_bytes, column_no, source, entries in sorted(lookups):
            category = expr(as_category(source)).alias("_category")
            if fitted_rows:
                key_counts = entries.selectExpr("category AS _category", "n_rows")
            else:
                key_counts = df.groupBy(category).agg(expr("count(*) AS n_rows"))
            # All broadcasts in a stage are held in memory at once, so check their cumulative size.
            total_bytes += n_bytes
            lookup = entries.selectExpr(
                "category AS _category", f"code AS _code{column_no}"
            )
            joined = join_lookup(
                joined.withColumn("_category", category),
                lookup,
                "_category",
                total_bytes,
                key_counts,
            )

        for name, code in code_exprs.items():
            if self.columns[name].encoder == FREQUENCY:
                code_exprs[name] = (
                    f"if({aliases[name]} IS NULL, 0D, coalesce({code}, 0D))"
                )
        return joined, code_exprs

    def _inlined(self, aliases: Mapping[str, str]) -> dict[str, str]:
        """Build SQL map lookups for low-cardinality columns. Strings are hex-encoded to avoid escaping."""
        inlined = self.only([name for name in aliases if self.columns[name].is_inlined])
        pairs = defaultdict(list)
        if inlined.columns:
            for column_no, hex_key, code in inlined.entries.selectExpr(
                "column_no", "hex(category)", "code"
            ).collect():
                pairs[column_no].append(f"string(X'{hex_key}'), {double(code)}")
        return {
            name: f"map({', '.join(sorted(pairs[column.column_no]))})[{as_category(aliases[name])}]"
            for name, column in inlined.columns.items()
        }

    def only(self, names: Sequence[str]) -> Codebook:
        columns = {
            name: column for name, column in self.columns.items() if name in names
        }
        if not columns:
            return EMPTY_CODEBOOK
        entries = self.entries.filter(
            col("column_no").isin([c.column_no for c in columns.values()])
        )
        return Codebook(columns, entries, repeated=self.repeated)

    def save(self, path: str) -> dict:
        """Write the entries to ``path`` and return the metadata required by ``load``."""
        if (
            self.columns
            and storage.qualify_path(self.entries.sparkSession, path)
            != self.loaded_from
        ):
            storage.save_table(self.entries, path)
        return {name: asdict(column) for name, column in self.columns.items()}

    @classmethod
    def load(cls, spark: SparkSession, path: str, description: dict) -> Codebook:
        if not description:
            return EMPTY_CODEBOOK
        columns = {
            name: EncodedColumn(
                column["column_no"], column["encoder"], CategoryStats(**column["stats"])
            )
            for name, column in description.items()
        }
        return cls(
            columns, storage.load_table(spark, path), storage.qualify_path(spark, path)
        )


EMPTY_CODEBOOK = Codebook({}, None)


@dataclass(frozen=True)
class CategoryCounts:
    """Materialized value counts for string columns, used to choose encoders and build a codebook."""

    stats: Mapping[str, CategoryStats]
    counts: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        profiles: Mapping[str, ColumnProfile] | None = None,
    ) -> CategoryCounts:
        if not columns:
            return cls({}, None)
        # A near-unique column has a count for almost every row, which few downstream steps need. Partitioning
        # lets the other steps prune them, but would create too many small files for a wide table.
        partition_cols = (
            ["column_no", "is_single"]
            if 2 * len(columns) < storage.MAX_OPEN_FOLDERS
            else []
        )
        raw_counts = count_categories(df, columns).withColumn(
            "is_single", expr("n_rows = 1 AND n_values = 1")
        )
        counts = storage.materialize(raw_counts, partition_cols)
        return cls(category_stats(counts, columns, profiles), counts)

    def codebook(self, encoders: Mapping[str, str]) -> Codebook:
        """Build a codebook. Labels are 0-based ranks in code point order; frequencies are relative to non-null rows."""
        columns = {
            name: EncodedColumn(column_no, encoders[name], stats)
            for column_no, (name, stats) in enumerate(self.stats.items())
            if name in encoders
        }
        if not columns:
            return EMPTY_CODEBOOK

        def get_counts(encoder: str) -> DataFrame:
            column_nos = [
                column.column_no
                for column in columns.values()
                if column.encoder == encoder
            ]
            return self.counts.filter(col("column_no").isin(column_nos))

        def build_entries(counts: DataFrame, code_expr: str) -> DataFrame:
            return counts.selectExpr(
                "column_no", "category", "n_rows", f"double({code_expr}) AS code"
            )

        totals = array_of(
            (str(max(stats.n_values, 1)) for stats in self.stats.values()), "bigint"
        )
        frequency = f"n_values / {totals}[column_no]"
        entries = build_entries(get_counts(FREQUENCY), frequency)
        if label_cols := [name for name in columns if encoders[name] == LABEL]:
            n_labels = sum(self.stats[name].n_distinct + 1 for name in label_cols)
            ranked = with_prefix_sums(
                get_counts(LABEL),
                ["category"],
                {"rank": "1"},
                by=["column_no"],
                n_rows=n_labels,
            )
            entries = entries.union(storage.materialize(build_entries(ranked, "rank")))
        return Codebook(
            columns,
            entries,
            repeated=build_entries(
                get_counts(FREQUENCY).filter("NOT is_single"), frequency
            ),
        )


def _encode(
    df: DataFrame, columns: Sequence[str], encoder: str, code_type: str
) -> DataFrame:
    codebook = CategoryCounts.of(df, columns).codebook(dict.fromkeys(columns, encoder))
    aliased_df, aliases = alias_by_position(df)
    joined, code_exprs = codebook.attach(
        aliased_df, {name: aliases[name] for name in columns}, fitted_rows=True
    )
    select_exprs = (
        f"{code_type}({code_exprs[name]})" if name in code_exprs else aliases[name]
        for name in df.columns
    )
    return joined.selectExpr(*select_exprs).toDF(*df.columns)


def label_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each string with its rank among the column's distinct values. Nulls are ranked as "nan"."""
    return _encode(df, columns, LABEL, "bigint")


def frequency_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each string with its relative frequency among the column's non-null values. Nulls map to 0."""
    return _encode(df, columns, FREQUENCY, "double")


def impute_mode(
    df: DataFrame, columns: Sequence[str], fallback: str = "UNKNOWN"
) -> DataFrame:
    """Fill nulls with the column's mode (the smallest value on ties), or ``fallback`` if the column is all null."""
    modes = (
        count_categories(df, columns)
        .filter("n_values > 0")
        .agg(
            *(
                expr(f"min(struct(-n_values, category)) FILTER (WHERE column_no = {k})")
                for k in range(len(columns))
            )
        )
        .collect()[0]
    )
    aliased_df, aliases = alias_by_position(df)
    fill_values = {
        aliases[name]: mode["category"] if mode else fallback
        for name, mode in zip(columns, modes)
    }
    return aliased_df.fillna(fill_values).toDF(*df.columns)
