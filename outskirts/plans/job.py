"""End-to-end anomaly detection: prepare, fit, score, flag, explain, project and report, in resumable stages."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import asdict, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64
from pyspark.sql.types import AtomicType, StructType

from outskirts import storage
from outskirts.errors import InputError, UnfinishedRunError
from outskirts.functions.columns import (
    FEATURES,
    alias_by_position,
    make_unique_name,
    make_unique_names,
    slot,
    create_small_dataframe,
)
from outskirts.operators import positions
from outskirts.operators.explain import (
    SHAP,
    explain,
    repartition_and_explain,
    with_null_explanations,
)
from outskirts.operators.flags import FLAG, Flagged, flag_anomalies
from outskirts.operators.forest import SCORE, Forest, fit_forest
from outskirts.operators.partitioning import repartition_if_small
from outskirts.operators.preparation import Prepared, prepare_features
from outskirts.operators.projection import compute_principal_axes
from outskirts.plans.model import AnomalyModel, load_detector, save_detector
from outskirts.session import run_concurrently
from outskirts.settings import DEFAULTS, Settings
from outskirts.sources import reports
from outskirts.sources.csv_files import OK, CsvFiles, CsvTable

log = logging.getLogger(__name__)

RESULT = "result"
SHAP_SUMMARY = "shap_summary"
PCA_2D = "pca_2d"
PCA_VARIANCE = "pca_variance"
EXCLUDED_COLUMNS = "excluded_columns"
RUN_SUMMARY = "run_summary"
SET_ASIDE = "set_aside_files"
FILE_ENCODINGS = "file_encodings"
REPORTS = (
    RESULT,
    SHAP_SUMMARY,
    PCA_2D,
    PCA_VARIANCE,
    EXCLUDED_COLUMNS,
    RUN_SUMMARY,
    SET_ASIDE,
    FILE_ENCODINGS,
)
RESULT_COLUMNS = (SCORE, FLAG, "top_feature", "top_shap_value")
_RUN_MARKER = "_run.json"
_SET_ASIDE_SCHEMA = "file_path string, status string, reason string"
_ENCODINGS_SCHEMA = "file_path string, encoding string"
_SUMMARY_SCHEMA = """n_files bigint, n_files_set_aside bigint, n_rows bigint, n_columns int, n_features int,
                     n_excluded int, n_anomalies bigint, n_explained bigint, pca_warning boolean"""


def detect_anomalies(
    spark: SparkSession,
    source: str | CsvTable | DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
    *,
    key: str | None = None,
    columns: Sequence[str] | None = None,
    work_dir: str | None = None,
    ordered: bool = False,
    **overrides,
) -> AnomalyJob:
    """Run the full job and write its reports, overwriting those of any previous run.

    Args:
        source: A directory of CSV files, a table loaded by ``CsvFiles``, or any DataFrame.
        output_dir: The output directory. Each report is written to its own subdirectory.
        settings: The job settings. Each can be overridden by keyword, as in ``contamination=0.02``.
        key, columns, work_dir: See ``AnomalyJob``.
        ordered: Sort the reports by key, so that reading their files in name order follows the input order.

    Raises:
        InputError: The directory is missing or has no CSV files, or there are under two rows or no usable features.
    """
    settings = replace(settings, **overrides)
    if not isinstance(source, (CsvTable, DataFrame)):
        _validate_output_dir(spark, source, output_dir)
        source = CsvFiles.in_folder(spark, source, settings).load()
    job = AnomalyJob(source, settings, key, columns, work_dir)
    job.write_reports(output_dir, ordered=ordered)
    return job


class AnomalyJob:
    """An anomaly detection run over one input. Each stage runs lazily and checkpoints its output.

    The stages are: fit the preprocessing and the forest; score; flag; explain. Given the ``work_dir`` of an
    interrupted run, a job reuses the completed stages, provided the input and settings are unchanged.
    Without a ``work_dir``, the scored rows are deleted when the application ends and only the model is kept.

    Args:
        key: A column that identifies and orders the rows. Without one, reports include a generated ``row_index``:
            the zero-based position in the input, with files ordered by path. Date formats are inferred from the
            first rows, so a joined or regrouped input needs a key or a sort to make that deterministic.
        columns: The columns to build features from. Defaults to all columns except the key.
    """

    def __init__(
        self,
        source: DataFrame | CsvTable,
        settings: Settings = DEFAULTS,
        key: str | None = None,
        columns: Sequence[str] | None = None,
        work_dir: str | None = None,
    ):
        if isinstance(source, CsvTable):
            self.table = source.rows
            self.key = source.key
            self._originals = source.names
            self._files = source.files
            self._origin = source.origin
            self._citation = source.citation
        else:
            self.table = source
            self.key = key
            self._originals = source.columns
            self._files = self._origin = self._citation = None
        self.spark = self.table.sparkSession
        self.settings = settings
        self.columns = [
            name
            for name in (self._originals if columns is None else columns)
            if name != self.key
        ]
        if missing_columns := [
            name
            for name in [*self.columns, self.key]
            if name and name not in self.table.columns
        ]:
            raise InputError(f"the input has no column {', '.join(missing_columns)}")

        self._row_key = self.key or make_unique_name("row_index", self.table.columns)
        self._has_order = bool(self.key) or positions.has_row_order(self.table)
        self._reported = (
            self._originals
            if self._row_key in self._originals
            else [self._row_key, *self._originals]
        )
        # Input columns use positional aliases between stages to avoid name collisions with generated columns.
        stored_names = dict.fromkeys([*self.table.columns, self._row_key])
        self._slots = {
            name: slot(position) for position, name in enumerate(stored_names)
        }
        if work_dir:
            self.work_dir = storage.join(work_dir, self._fingerprint())
            self.model_dir = storage.join(self.work_dir, "model")
        else:
            self.work_dir = storage.temporary_folder(self.spark, "work")
            self.model_dir = storage.join(
                storage.scratch_path(self.spark, "run"), "model"
            )

    @cached_property
    def _scored(self) -> DataFrame:
        path = storage.join(self.work_dir, "scores")
        if not storage.has_table(self.spark, path):
            with storage.scratch_scope():
                prepared, forest = self._fit()
                storage.save_table(
                    repartition_if_small(self._by_slot(prepared)).withColumn(
                        SCORE, forest.score()
                    ),
                    path,
                )
        scored_df = storage.load_table(self.spark, path)
        return (
            scored_df
            if self.key
            else positions.locators_to_positions(scored_df, self._slots[self._row_key])
        )

    def _fit(self) -> tuple[Prepared, Forest]:
        df = (
            self.table
            if self.key
            else self.table.select(
                "*", positions.row_locator(self.table).alias(self._row_key)
            )
        )
        with suppress(FileNotFoundError):
            preparation, forest = load_detector(self.spark, self.model_dir)
            return preparation.transform(df, df.columns), forest
        sort_key = self._row_key if self._has_order else None
        prepared = prepare_features(
            df, self.settings, sort_key, self.columns, carry=df.columns, reusable=True
        )
        key = self.key and self._slots[self.key]
        forest = fit_forest(
            self._by_slot(prepared),
            prepared.names,
            prepared.moments.n,
            self.settings,
            key,
        )
        save_detector(self.spark, prepared.preparation, forest, self.model_dir)
        return prepared, forest

    @cached_property
    def model(self) -> AnomalyModel:
        """The fitted model. It is saved to ``model_dir`` and can be reloaded to score new rows."""
        with suppress(FileNotFoundError):
            return AnomalyModel.load(self.spark, self.model_dir)
        scored_df = self._scored
        preparation, forest = load_detector(self.spark, self.model_dir)
        cutoff = flag_anomalies(
            scored_df, self.settings.contamination, preparation.moments.n
        ).cutoff
        model = AnomalyModel(
            preparation, forest, cutoff, compute_principal_axes(preparation.moments)
        )
        model.seal(self.spark, self.model_dir)
        return model

    def flag(self) -> Flagged:
        """Run the stages needed to score and flag every row."""
        return Flagged(self._scored, self.model.cutoff)

    @cached_property
    def _explained(self) -> DataFrame:
        path = storage.join(self.work_dir, "explanations")
        with suppress(FileNotFoundError):
            return storage.load_table(self.spark, path)
        flagged, forest = self.flag(), self.model.forest
        if self.settings.explain_all:
            return storage.save_table(explain(flagged.rows, forest), path)
        return storage.save_table(
            repartition_and_explain(
                flagged.anomalies, forest, self.settings.contamination
            ),
            path,
        )

    @cached_property
    def _finished(self) -> DataFrame:
        df = self._explained
        if not self.settings.explain_all:
            df = df.unionByName(with_null_explanations(self.flag().others))
        return self.model.axes.project(df)

    @property
    def pca_warning(self) -> bool:
        return self.model.axes.explains_less_than(self.settings.pca_warning_limit)

    def results(self, carry: Sequence[str] | None = None) -> DataFrame:
        """Return the input columns, or those in ``carry``, with the score, flag, top feature and PCA coordinates."""
        names = self._reported if carry is None else carry
        return self._beside_input(
            self._finished, names, after=[*RESULT_COLUMNS, "pc1", "pc2"]
        )

    @property
    def _trace(self) -> list[str]:
        if self._origin is None:
            raise ValueError("only the records of a folder can be traced to files")
        return [self.key, self._origin]

    def results_by_record(self) -> DataFrame:
        """Return each record's results with its row index and source file. Requires a CSV directory source.

        Includes the record number within the file and the cited cell values, when available.
        """
        return self.results([*self._trace, *self._citation])

    def results_by_file(self) -> DataFrame:
        """Return each file's anomaly rate and highest-scoring record, to help identify faulty exports.

        Requires a CSV directory source.
        """
        df = self.results(self._trace).toDF(
            "row_index", "file_path", *RESULT_COLUMNS, "pc1", "pc2"
        )
        top_record_expr = f"max(struct({SCORE}, -row_index AS earliest, top_feature))"
        return df.groupBy("file_path").agg(
            expr("count(*) AS n_records"),
            expr(f"sum({FLAG}) AS n_anomalies"),
            expr(f"avg({FLAG}) AS anomaly_share"),
            expr(f"max({SCORE}) AS worst_score"),
            expr(f"-{top_record_expr}.earliest - min(row_index) AS worst_record_no"),
            expr(f"{top_record_expr}.top_feature AS worst_reason"),
        )

    def explanations(self) -> DataFrame:
        """Return the key, score and array of SHAP values for each explained row."""
        return self._beside_input(self._explained, [self._row_key], after=[SCORE, SHAP])

    @cached_property
    def summary(self) -> DataFrame:
        """A single row of input, feature, anomaly and explanation counts. File counts are null for DataFrame input."""
        preparation = self.model.preparation

        def count_files() -> Sequence[int | None]:
            if self._files is None:
                return None, None
            count_exprs = f"count_if(status = '{OK}')", f"count_if(status != '{OK}')"
            return self._files.verdicts.selectExpr(*count_exprs).collect()[0]

        file_counts, *result_counts = run_concurrently(
            self.spark, count_files, self.flag().anomalies.count, self._explained.count
        )
        sizes = (
            preparation.moments.n,
            len(self._originals),
            len(preparation.features),
            len(preparation.excluded),
        )
        log.info(
            "Flagged %d and explained %d of %d rows",
            *result_counts,
            preparation.moments.n,
        )
        return create_small_dataframe(
            self.spark,
            [(*file_counts, *sizes, *result_counts, self.pca_warning)],
            _SUMMARY_SCHEMA,
        )

    def report(self, name: str, ordered: bool = False) -> DataFrame:
        """Return the named report as a DataFrame with its output column names."""
        key = self._slots[self._row_key]
        if ordered and not self._has_order:
            raise InputError(
                "the input has no order of its own; sort it, or name a key"
            )

        def sort_if_ordered(df: DataFrame) -> DataFrame:
            return reports.sort_across_files(df, key) if ordered else df

        if name == RESULT:
            return self._beside_input(
                sort_if_ordered(self._finished), self._reported, after=RESULT_COLUMNS
            )
        if name == PCA_2D:
            df = sort_if_ordered(self._finished).withColumnsRenamed(
                {"pc1": "PC1", "pc2": "PC2"}
            )
            return self._beside_input(
                df,
                self._reported,
                before=["PC1", "PC2"],
                after=[SCORE, FLAG, "top_feature"],
            )
        if name == SHAP_SUMMARY:
            header = make_unique_names([self._row_key, *self.model.forest.features])
            shap_exprs = (f"{SHAP}[{position}]" for position in range(len(header) - 1))
            return (
                sort_if_ordered(self._explained)
                .selectExpr(key, *shap_exprs)
                .toDF(*header)
            )
        if name == PCA_VARIANCE:
            return self.model.axes.variance_table(self.spark).coalesce(1)
        if name == EXCLUDED_COLUMNS:
            return self.model.preparation.exclusions(self.spark)
        if name == RUN_SUMMARY:
            return self.summary.coalesce(1)
        if name == SET_ASIDE:
            return (
                self._files.set_aside
                if self._files
                else create_small_dataframe(self.spark, [], _SET_ASIDE_SCHEMA)
            )
        if name == FILE_ENCODINGS:
            files_df = (
                self._files.verdicts
                if self._files
                else create_small_dataframe(self.spark, [], _ENCODINGS_SCHEMA)
            )
            return files_df.select("file_path", "encoding")
        raise ValueError(f"there is no report named {name!r}; choose from {REPORTS}")

    def write_reports(
        self, output_dir: str, names: Sequence[str] = REPORTS, ordered: bool = False
    ) -> None:
        """Write the reports concurrently. They are marked complete only after every write succeeds."""
        for name, first_column in (
            (RESULT, self._reported[0]),
            (SHAP_SUMMARY, self._row_key),
        ):
            if name in names:
                reports.check_first_column_name(first_column)
        marker_path = storage.join(output_dir, _RUN_MARKER)
        run = {"work_dir": self.work_dir, "ordered": ordered}
        marker = storage.read_json(self.spark, marker_path) or {}
        completed = marker["reports"] if marker.get("run") == run else {}
        if all(
            name in completed
            and storage.exists(self.spark, storage.join(output_dir, name))
            for name in names
        ):
            return

        report_dfs = {name: self.report(name, ordered) for name in names}
        if self.pca_warning and PCA_2D in names:
            explained_variance_pct = 100 * sum(self.model.axes.ratios)
            log.warning(
                "The map explains only %.1f%% of the variance and may mislead",
                explained_variance_pct,
            )

        def write_report(name: str) -> None:
            if name == EXCLUDED_COLUMNS:
                lines = [column for column, _ in self.model.preparation.excluded]
                reports.write_lines(self.spark, lines, storage.join(output_dir, name))
            else:
                reports.write_csv(report_dfs[name], storage.join(output_dir, name))

        marker = {"run": run, "settings": asdict(self.settings), "reports": {}}
        storage.write_json(self.spark, marker_path, marker)
        with reports.case_sensitive_names(
            self.spark, [column for df in report_dfs.values() for column in df.columns]
        ):
            run_concurrently(
                self.spark, *(partial(write_report, name) for name in names)
            )
        marker["reports"] = completed | {
            name: df.schema.jsonValue() for name, df in report_dfs.items()
        }
        storage.write_json(self.spark, marker_path, marker)

    def _by_slot(self, prepared: Prepared) -> DataFrame:
        return prepared.rows.toDF(
            *(self._slots[name] for name in prepared.carry), FEATURES
        )

    def _beside_input(
        self,
        df: DataFrame,
        names: Sequence[str],
        before: Sequence[str] = (),
        after: Sequence[str] = (),
    ) -> DataFrame:
        """Select input columns between ``before`` and ``after``. Conflicting input names get a numeric suffix."""
        selected_df = df.selectExpr(
            *before, *(self._slots[name] for name in names), *after
        )
        return selected_df.toDF(
            *before, *make_unique_names(names, [*before, *after]), *after
        )

    def _fingerprint(self) -> str:
        """Hash the settings and input data. Row order affects the hash only when it determines the row index."""
        df, _ = alias_by_position(self.table)
        hash_inputs = []
        for field in df.schema:
            # xxhash64 skips nulls and rejects maps, so add a null indicator and serialize complex types to JSON.
            is_atomic = isinstance(field.dataType, AtomicType)
            hash_inputs += [
                f"{field.name} IS NULL",
                field.name if is_atomic else f"to_json(struct({field.name}))",
            ]
        row_hash = expr(f"xxhash64({', '.join(hash_inputs)})").alias("digest")
        with storage.scratch_scope():
            if self._has_order and not self.key:
                hashed_df = storage.materialize(
                    df.select(
                        row_hash, positions.row_locator(self.table).alias("place")
                    )
                )
                df, row_hash = positions.locators_to_positions(
                    hashed_df, "place"
                ), xxhash64("digest", "place")
            checksum = df.select(
                count("*"), F.sum(row_hash.cast("decimal(20, 0)")).cast("string")
            ).collect()[0]
        payload = [
            asdict(self.settings),
            self.key,
            self.columns,
            self.table.dtypes,
            checksum,
        ]
        return hashlib.sha256(json.dumps(payload).encode()).hexdigest()[:32]


def read_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a saved report. Raises ``UnfinishedRunError`` unless its run finished writing all its reports."""
    completed = (
        storage.read_json(spark, storage.join(output_dir, _RUN_MARKER)) or {}
    ).get("reports", {})
    if name not in completed:
        raise UnfinishedRunError(f"{output_dir} holds no finished {name} report")
    if name == EXCLUDED_COLUMNS:
        return spark.read.text(storage.join(output_dir, name)).toDF("column_name")
    return reports.read_csv(
        spark, storage.join(output_dir, name), StructType.fromJson(completed[name])
    )


def _validate_output_dir(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    input_path = storage.qualify_path(spark, input_dir) + "/"
    for name in REPORTS:
        if input_path.startswith(
            storage.join(storage.qualify_path(spark, output_dir), name, "")
        ):
            raise ValueError(
                f"the {name} report would replace the input folder {input_dir}"
            )
